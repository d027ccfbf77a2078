WITH seen AS (
    SELECT subreddit, url, min(fetched_at) AS first_seen, max(score) AS peak_score
    FROM listed_posts GROUP BY ALL
)
SELECT url,
       CASE WHEN a.first_seen < b.first_seen THEN a.subreddit
            WHEN a.first_seen > b.first_seen THEN b.subreddit ELSE 'both' END AS first_in,
       a.first_seen AS stocks_first_seen, b.first_seen AS wallstreetbets_first_seen,
       a.peak_score AS stocks_peak_score, b.peak_score AS wallstreetbets_peak_score
FROM seen AS a JOIN seen AS b USING (url)
WHERE a.subreddit = 'stocks' AND b.subreddit = 'wallstreetbets'
