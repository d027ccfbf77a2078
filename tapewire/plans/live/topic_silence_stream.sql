SELECT *, (epoch_us(silent_until) - epoch_us(silent_from)) // 1000000 AS silent_seconds
FROM (
    SELECT topic, lag(msg_time) OVER (PARTITION BY topic ORDER BY msg_time) AS silent_from,
           msg_time AS silent_until
    FROM all_messages
)
WHERE silent_until > silent_from + INTERVAL 2 HOUR
