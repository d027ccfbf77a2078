WITH judged AS (
    SELECT human_label, sentiment AS predicted FROM headline_labels JOIN word_labels ON text = headline
    WHERE human_label IN ('POSITIVE', 'NEGATIVE')
)
SELECT sentiment, count(*) FILTER (human_label = sentiment) AS judged_count,
       count(*) FILTER (predicted = sentiment) AS predicted_count,
       count(*) FILTER (human_label = sentiment AND predicted = sentiment) AS correct_count,
       correct_count / nullif(predicted_count, 0) AS precision_score,
       correct_count / nullif(judged_count, 0) AS recall_score,
       2 * correct_count / nullif(judged_count + predicted_count, 0) AS f1_score
FROM (VALUES ('POSITIVE'), ('NEGATIVE')) AS labels (sentiment) LEFT JOIN judged ON true
GROUP BY sentiment
