SELECT msg_partition, msg_offset, symbol, price FROM decoded_prices
