SELECT topic, msg_time::DATE AS msg_date, count(*) AS message_count,
       count(*) FILTER (NOT readable) AS unreadable, count(*) FILTER (declared) AS as_declared,
       count(*) FILTER (usable AND NOT declared) AS by_fallback,
       count(*) FILTER (readable AND NOT usable) AS without_value
FROM (
    SELECT topic, msg_time, readable, numbers['price'] IS NOT NULL AS declared,
           price IS NOT NULL AS usable
    FROM decoded_prices
    UNION ALL
    SELECT topic, msg_time, readable, strings['headline'] IS NOT NULL, headline IS NOT NULL
    FROM decoded_news
)
GROUP BY ALL
