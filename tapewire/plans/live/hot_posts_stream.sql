WITH closing AS (
    SELECT DISTINCT subreddit, fetched_at::DATE AS list_date, listing_id, hot_rank, title, score, url
    FROM listed_posts WHERE subreddit IN ('stocks', 'wallstreetbets')
    QUALIFY listing_id = first_value(listing_id) OVER (
        PARTITION BY subreddit, fetched_at::DATE ORDER BY fetched_at DESC, listing_id DESC
    )
)
SELECT subreddit, list_date,
       row_number() OVER (PARTITION BY subreddit, list_date ORDER BY hot_rank)::INT AS place,
       listing_id, title, score, url
FROM closing QUALIFY place <= 5
