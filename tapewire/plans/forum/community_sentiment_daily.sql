WITH posts AS (
    SELECT subreddit, title, greatest(coalesce(score, 0), 0) AS weight,
           (min(fetched_at) OVER (PARTITION BY subreddit, url))::DATE AS post_date
    FROM listed_posts WHERE title IS NOT NULL AND url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY subreddit, url ORDER BY fetched_at DESC, listing_id DESC, hot_rank DESC
    ) = 1
)
SELECT subreddit, post_date, count(*) AS post_count,
       count(*) FILTER (sentiment = 'POSITIVE') AS positive_count,
       sum(if(sentiment = 'POSITIVE', weight, 0)) / nullif(sum(weight), 0) AS weighted_positive_share
FROM posts JOIN word_labels ON text = title
GROUP BY subreddit, post_date
