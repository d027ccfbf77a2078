SELECT msg_partition, msg_offset, symbol, trade_date, numbers['open'] AS open_price,
       numbers['high'] AS high_price, numbers['low'] AS low_price,
       coalesce(numbers['close'], numbers['price']) AS close_price, integers['volume'] AS volume
FROM decoded_prices WHERE readable
