SELECT url, title, source_name, min(fetched_at) OVER same_url AS first_seen, fetched_at AS last_seen,
       count(*) OVER same_url AS sightings, min(article_number) OVER same_url AS best_position
FROM article_elements WHERE url IS NOT NULL
WINDOW same_url AS (PARTITION BY url)
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY fetched_at DESC, response_id DESC, article_number
) = 1
