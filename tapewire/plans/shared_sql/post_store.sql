-- The labelled store that the published posts leave.
SELECT subreddit, title, sentiment, count(*) AS message_count, max(score) AS peak_score
FROM published_posts JOIN word_labels ON text = title GROUP BY ALL
