-- Every message, with its members in one map for each JSON type.
SELECT *, coalesce(json_type(doc) = 'OBJECT', false) AS readable
FROM all_messages
LEFT JOIN (
    SELECT topic, msg_partition, msg_offset,
           map_from_entries(list((field_name, string_value))) AS strings,
           map_from_entries(list((field_name, number_value))) AS numbers,
           map_from_entries(list((field_name, integer_value))) AS integers
    FROM message_members GROUP BY ALL
) USING (topic, msg_partition, msg_offset)
