SELECT * FROM listed_posts WHERE subreddit IN ('stocks', 'wallstreetbets')
