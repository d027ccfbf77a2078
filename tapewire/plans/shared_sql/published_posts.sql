SELECT * EXCLUDE (place) FROM ranked_posts
WHERE place <= 5 AND subreddit IN ('stocks', 'wallstreetbets')
