SELECT time_bucket(INTERVAL 6 HOUR, msg_time) - to_hours(hours_back) AS window_start, source_name,
       count(*) AS message_count, count(*) FILTER (sentiment = 'POSITIVE') AS positive_count,
       positive_count / message_count AS positive_share
FROM (
    SELECT *, unnest([0, 6, 12, 18]) AS hours_back
    FROM streamed_headlines JOIN word_labels ON word_labels.text = headline
)
GROUP BY window_start, source_name
