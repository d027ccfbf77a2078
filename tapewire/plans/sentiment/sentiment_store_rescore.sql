SELECT headline, stored.sentiment AS old_sentiment, fresh.sentiment AS new_sentiment
FROM stored_sentiments AS stored JOIN word_labels AS fresh ON text = headline
WHERE old_sentiment IS DISTINCT FROM new_sentiment
