SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY subreddit, hot_rank)::INT AS post_number
FROM published_posts
