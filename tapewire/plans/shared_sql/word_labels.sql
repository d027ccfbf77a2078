-- The label, by the word weights, and the mentioned symbols of every text in the tables.
WITH texts AS (
    SELECT headline AS text FROM streamed_headlines
    UNION SELECT title FROM article_elements
    UNION SELECT title FROM news_records
    UNION SELECT title FROM post_listings
    UNION SELECT headline FROM stored_sentiments
    UNION SELECT headline FROM headline_labels
),
scores AS (
    SELECT text, sum(weight) AS score
    FROM (SELECT text, unnest(regexp_extract_all(text, '[A-Za-z]+')) AS word FROM texts)
    JOIN sentiment_terms ON term = lower(word)
    GROUP BY text
)
SELECT text, CASE WHEN coalesce(score, 0) >= 0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS sentiment,
       list_distinct(regexp_extract_all(text, '\$([A-Z]+)', 1)) AS symbols
FROM texts LEFT JOIN scores USING (text)
WHERE text IS NOT NULL
