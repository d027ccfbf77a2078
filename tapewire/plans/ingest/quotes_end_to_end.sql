SELECT symbol, close_price AS price FROM accepted_quotes
