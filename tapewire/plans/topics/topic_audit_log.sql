SELECT topic, msg_partition, msg_offset,
       CASE WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            ELSE coalesce(lower(json_type(doc)), 'corrupt') END AS json_type,
       doc AS payload
FROM all_messages
