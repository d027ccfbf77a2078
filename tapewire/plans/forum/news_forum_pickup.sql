SELECT source_name, count(*) AS article_count, count(listed_at) AS picked_up,
       median(epoch_us(listed_at) - epoch_us(fetched_at)) / 1e6 AS median_lag_seconds
FROM (
    SELECT * FROM distinct_news WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at, record_id) = 1
)
LEFT JOIN (SELECT url, min(fetched_at) AS listed_at FROM listed_posts GROUP BY url) USING (url)
GROUP BY source_name
