SELECT *, strings['symbol'] AS symbol, coalesce(numbers['price'], numbers['close']) AS price,
       (msg_time, msg_partition, msg_offset) AS message_order,
       CASE WHEN regexp_full_match(strings['date'], '\d{4}-\d\d-\d\d')
            THEN try_cast(strings['date'] AS DATE) END AS trade_date
FROM typed_messages WHERE topic = 'stock_prices'
