WITH carried AS (
    SELECT title, first_value(title) OVER (
               PARTITION BY url ORDER BY published_at DESC NULLS LAST, fetched_at DESC, record_id DESC
           ) AS current_title
    FROM distinct_news WHERE title IS NOT NULL AND url IS NOT NULL
)
SELECT headline, sentiment, min(current_title) AS replaced_by
FROM stored_sentiments JOIN carried ON title = headline
WHERE headline NOT IN (SELECT current_title FROM carried)
GROUP BY headline, sentiment
