SELECT 'news' AS feed, * FROM rejected_news
UNION ALL BY NAME SELECT 'quotes' AS feed, * FROM rejected_quotes
