SELECT * FROM rejected_quotes
