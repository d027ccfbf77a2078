SELECT mention.msg_partition, mention.msg_offset, mention.symbol, count(price) AS match_count,
       arg_min(price, message_order) AS first_price, arg_max(price, message_order) AS last_price
FROM (
    SELECT *, unnest(list_distinct(regexp_extract_all(headline, '\$([A-Z]+)', 1))) AS symbol
    FROM streamed_headlines
) AS mention
LEFT JOIN ticks AS tick ON tick.symbol = mention.symbol AND tick.msg_time > mention.msg_time
                       AND tick.msg_time <= mention.msg_time + INTERVAL 1 HOUR
GROUP BY ALL
