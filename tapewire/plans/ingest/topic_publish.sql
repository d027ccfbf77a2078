SELECT *, 0::BIGINT AS keyed_messages FROM (
    SELECT 'stock_prices' AS topic, 'close,date,high,low,open,symbol,volume' AS field_names,
           count(*) AS message_count
    FROM accepted_quotes
    UNION ALL SELECT 'stock_news', 'published_at,source,title,url', count(*) FROM accepted_articles
    UNION ALL
    SELECT 'stock_reddit', 'created_utc,score,subreddit,title,url', count(*) FROM published_posts
) WHERE message_count > 0
