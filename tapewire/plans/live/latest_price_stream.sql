SELECT symbol, arg_max(price, message_order) AS price, max(msg_time) AS msg_time,
       count(*) AS message_count
FROM ticks GROUP BY symbol
