SELECT sha256(text) AS document_id, text AS headline, sentiment
FROM word_labels WHERE text IN (SELECT headline FROM streamed_headlines)
