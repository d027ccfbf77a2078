SELECT DISTINCT sha256(title) AS document_id, title AS headline, sentiment
FROM news_records JOIN word_labels ON text = title
