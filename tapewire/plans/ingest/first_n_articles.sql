SELECT response_id, article_number, title, url FROM article_elements WHERE article_number <= 5
