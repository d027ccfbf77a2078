SELECT * FROM decoded_news WHERE headline IS NOT NULL
