SELECT topic, msg_time::DATE AS msg_date, count(*) AS message_count,
       count(*) FILTER (msg_value IS NULL) AS null_values,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       min(msg_time) AS first_time, max(msg_time) AS last_time
FROM all_messages GROUP BY ALL
