SELECT feed, fetched_at::DATE AS fetch_date, count(*) AS response_count,
       count(*) FILTER (doc IS NULL) AS malformed,
       count(*) FILTER (NOT has_key) AS missing_key, count(*) FILTER (has_key) AS answered,
       coalesce(sum(items), 0)::BIGINT AS item_count
FROM (
    SELECT 'quotes' AS feed, fetched_at, doc,
           list_contains(json_keys(doc), 'Time Series (Daily)') AS has_key,
           len(json_keys(series)) AS items
    FROM quote_replies
    UNION ALL
    SELECT 'news', fetched_at, doc, list_contains(json_keys(doc), 'articles'),
           json_array_length(articles)
    FROM news_replies
)
GROUP BY ALL
