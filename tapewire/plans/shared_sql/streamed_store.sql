-- The landed store after the whole news topic has been upserted into it.
SELECT headline, CASE WHEN last_time IS NULL THEN stored.sentiment ELSE label END AS sentiment,
       last_time
FROM stored_sentiments AS stored
FULL JOIN (
    SELECT headline, sentiment AS label, max(msg_time) AS last_time
    FROM streamed_headlines AS streamed JOIN word_labels ON word_labels.text = headline
    GROUP BY ALL
) USING (headline)
