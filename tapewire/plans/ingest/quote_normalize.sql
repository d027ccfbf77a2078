SELECT * FROM accepted_quotes
