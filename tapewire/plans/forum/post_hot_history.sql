SELECT subreddit, url, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT listing_id) AS listing_count, min(hot_rank) AS best_rank,
       max(score) AS peak_score,
       first(title ORDER BY fetched_at DESC, listing_id DESC, hot_rank) AS last_title,
       first(score ORDER BY fetched_at DESC, listing_id DESC, hot_rank) AS last_score
FROM listed_posts WHERE url IS NOT NULL GROUP BY subreddit, url
