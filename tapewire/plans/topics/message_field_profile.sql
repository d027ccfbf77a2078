SELECT topic, field_name, json_type, count(*) AS message_count,
       min(msg_time) AS first_time, max(msg_time) AS last_time
FROM message_members GROUP BY ALL
