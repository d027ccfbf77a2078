-- The top-level members of the messages that are JSON objects.
SELECT topic, msg_partition, msg_offset, msg_time, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       CASE WHEN kind = 'VARCHAR' THEN member ->> '$' END AS string_value,
       CASE WHEN json_type = 'number' THEN member::DOUBLE END AS number_value,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN try_cast(member AS BIGINT) END AS integer_value
FROM (
    SELECT *, json_type(member) AS kind
    FROM (
        SELECT *, unnest(json_keys(doc)) AS field_name, unnest(json_extract(doc, '$.*')) AS member
        FROM all_messages WHERE json_type(doc) = 'OBJECT'
    )
)
