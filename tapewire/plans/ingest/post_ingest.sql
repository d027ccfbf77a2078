SELECT * FROM published_posts
