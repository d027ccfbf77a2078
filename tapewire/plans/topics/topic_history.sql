-- With nothing archived yet, every message comes from its topic.
SELECT topic, msg_partition, msg_offset, msg_time, 'topic' AS held_in, text AS message,
       sha256(msg_value) AS value_sha256
FROM all_messages
