SELECT 'stock_prices' AS store_name, symbol AS item, count(*) AS row_count
FROM decoded_prices GROUP BY symbol
UNION ALL SELECT 'stock_news_sentiment', sentiment, count(*) FROM streamed_store GROUP BY sentiment
