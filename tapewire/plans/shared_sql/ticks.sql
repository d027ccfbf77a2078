SELECT * FROM decoded_prices WHERE symbol IS NOT NULL AND price IS NOT NULL
