SELECT 'quotes' AS feed, response_id,
       coalesce(list_contains(json_keys(doc), 'Time Series (Daily)'), false) AS has_data
FROM quote_replies
UNION ALL
SELECT 'news', response_id, coalesce(list_contains(json_keys(doc), 'articles'), false)
FROM news_replies
