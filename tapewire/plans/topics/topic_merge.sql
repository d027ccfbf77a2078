SELECT topic, msg_partition, msg_offset, msg_time, octet_length(msg_value)::INT AS value_bytes,
       text AS message
FROM all_messages
