WITH texts AS (
    SELECT topic, msg_time::DATE AS msg_date, headline AS text FROM streamed_headlines
    UNION
    SELECT topic, msg_time::DATE, strings['title'] FROM typed_messages WHERE topic = 'stock_reddit'
),
counts AS (
    SELECT msg_date, symbol, count(*) FILTER (topic = 'stock_news') AS news_texts,
           count(*) FILTER (topic = 'stock_reddit') AS post_texts
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(text, '\$([A-Z]+)', 1))) AS symbol FROM texts)
    GROUP BY ALL
)
SELECT msg_date,
       row_number() OVER (PARTITION BY msg_date ORDER BY news_texts + post_texts DESC, symbol)::INT
           AS place,
       symbol, news_texts, post_texts
FROM counts QUALIFY place <= 10
