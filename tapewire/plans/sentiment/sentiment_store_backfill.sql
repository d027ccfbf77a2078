SELECT headline, coalesce(stored.sentiment, fresh.sentiment) AS sentiment,
       CASE WHEN stored.headline IS NULL THEN 'inserted'
            WHEN stored.sentiment IS NULL AND fresh.sentiment IS NOT NULL THEN 'filled'
            ELSE 'kept' END AS outcome
FROM stored_sentiments AS stored
FULL JOIN (
    SELECT DISTINCT title AS headline, sentiment FROM news_records JOIN word_labels ON text = title
) AS fresh USING (headline)
