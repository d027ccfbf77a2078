SELECT msg_partition, msg_offset, msg_time, symbol, price FROM decoded_prices
QUALIFY msg_offset >= min(msg_offset) FILTER (msg_time >= TIMESTAMP '2024-05-01 21:30:00')
                      OVER (PARTITION BY msg_partition)
