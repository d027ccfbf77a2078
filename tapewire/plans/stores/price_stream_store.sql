SELECT symbol, price FROM decoded_prices
