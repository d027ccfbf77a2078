SELECT msg_partition, msg_offset, msg_time, symbol, price FROM decoded_prices
