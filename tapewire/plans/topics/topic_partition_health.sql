SELECT topic, msg_partition, count(*) AS message_count,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       count(*) FILTER (lateness > 3600000000) AS late_messages,
       max(lateness) // 1000 AS max_lateness_ms
FROM (
    SELECT *, max(epoch_us(msg_time)) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
              - epoch_us(msg_time) AS lateness
    FROM all_messages
)
GROUP BY topic, msg_partition
