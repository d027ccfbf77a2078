SELECT DISTINCT * FROM listed_posts
