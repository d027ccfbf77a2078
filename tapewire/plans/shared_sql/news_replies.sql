SELECT *, json_extract(doc, '$.articles') AS articles
FROM (
    SELECT response_id, body, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM news_responses
)
