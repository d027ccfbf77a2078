-- The three topics as one table. doc is the value as text if that is valid JSON.
SELECT * EXCLUDE (text), text, CASE WHEN json_valid(text) THEN text END AS doc
FROM (
    SELECT topic, msg_partition, msg_offset, msg_time AT TIME ZONE 'UTC' AS msg_time, msg_value,
           try(decode(msg_value)) AS text
    FROM (
        SELECT * REPLACE ('stock_prices' AS topic) FROM price_messages
        UNION ALL SELECT * REPLACE ('stock_news' AS topic) FROM news_messages
        UNION ALL SELECT * REPLACE ('stock_reddit' AS topic) FROM post_messages
    )
)
