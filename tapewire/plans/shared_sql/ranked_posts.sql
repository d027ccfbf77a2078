-- Each list's distinct rows as they would be published, with their places.
SELECT *, row_number() OVER (PARTITION BY listing_id, subreddit ORDER BY hot_rank)::INT AS place
FROM (
    SELECT DISTINCT listing_id, subreddit, hot_rank, title, score, url,
           CASE WHEN isfinite(created_utc) THEN created_utc END AS created_utc
    FROM post_listings
)
