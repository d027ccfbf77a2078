SELECT headline, coalesce(fresh.sentiment, stored.sentiment) AS sentiment
FROM stored_sentiments AS stored
FULL JOIN (
    SELECT DISTINCT title AS headline, sentiment FROM news_records JOIN word_labels ON text = title
) AS fresh USING (headline)
