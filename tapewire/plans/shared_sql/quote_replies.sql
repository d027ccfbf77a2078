SELECT *, json_extract(doc, '$."Time Series (Daily)"') AS series
FROM (
    SELECT response_id, coalesce(symbol, 'IBM') AS symbol, body,
           fetched_at AT TIME ZONE 'UTC' AS fetched_at,
           CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS doc
    FROM quote_responses
)
