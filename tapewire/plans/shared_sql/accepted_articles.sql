SELECT response_id, article_number, title, source_name, published_at, url
FROM article_elements ANTI JOIN rejected_news USING (response_id)
WHERE article_number <= 5
