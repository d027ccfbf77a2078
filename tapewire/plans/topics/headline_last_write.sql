SELECT headline, source_name, msg_time, msg_partition, msg_offset,
       count(*) OVER (PARTITION BY headline) AS write_count
FROM streamed_headlines
QUALIFY row_number() OVER (
    PARTITION BY headline ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC
) = 1
