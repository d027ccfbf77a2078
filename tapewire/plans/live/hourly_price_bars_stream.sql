SELECT symbol, date_trunc('hour', msg_time) AS hour_start,
       arg_min(price, message_order) AS first_price, max(price) AS high_price,
       min(price) AS low_price, arg_max(price, message_order) AS last_price,
       count(*) AS message_count
FROM ticks GROUP BY ALL
