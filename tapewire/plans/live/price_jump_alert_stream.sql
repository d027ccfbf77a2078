SELECT *, price / previous_price AS price_ratio
FROM (
    SELECT msg_partition, msg_offset, symbol, msg_time, price,
           lag(price) OVER (PARTITION BY symbol ORDER BY message_order) AS previous_price
    FROM ticks WHERE price > 0
)
WHERE price_ratio >= 1.05 OR price_ratio <= 0.95
