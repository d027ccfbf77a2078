SELECT listing_id, subreddit, hot_rank, title, score, url,
       CASE WHEN isfinite(created_utc) THEN created_utc END AS created_utc
FROM post_listings
