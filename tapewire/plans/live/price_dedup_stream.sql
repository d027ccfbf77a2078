SELECT msg_partition, msg_offset, msg_time, symbol, price, count(*) OVER copies AS copy_count
FROM ticks
WINDOW copies AS (PARTITION BY msg_value, msg_time::DATE)
QUALIFY message_order = min(message_order) OVER copies
