WITH RECURSIVE nodes AS (
    SELECT topic, msg_partition, msg_offset, NULL::VARCHAR AS field_name, '$' AS path, 0 AS depth,
           doc::JSON AS node
    FROM all_messages WHERE doc IS NOT NULL
    UNION ALL
    SELECT topic, msg_partition, msg_offset, if(depth = 0, name, field_name),
           path || CASE WHEN name IS NULL THEN '[' || place || ']'
                        WHEN regexp_full_match(name, '[A-Za-z_]\w*') THEN '.' || name
                        ELSE '["' || replace(replace(name, '\', '\\'), '"', '\"') || '"]' END,
           depth + 1, child
    FROM (
        SELECT * EXCLUDE (children), unnest(json_keys(node)) AS name, unnest(children) AS child,
               unnest(range(len(children))) AS place
        FROM (
            SELECT *, json_extract(node, '$.*') || json_extract(node, '$[*]') AS children FROM nodes
        )
    )
)
SELECT * EXCLUDE (node, kind),
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       CASE WHEN kind = 'VARCHAR' THEN node ->> '$' END AS string_value,
       CASE WHEN json_type = 'number' THEN node::DOUBLE END AS number_value,
       CASE WHEN kind = 'BOOLEAN' THEN node::BOOLEAN END AS boolean_value
FROM (SELECT *, json_type(node) AS kind FROM nodes)
WHERE len(json_keys(node)) + json_array_length(node) = 0
