-- Every element of every article list; is_complete says whether it has all four keys.
SELECT response_id, fetched_at, article_number::INT AS article_number,
       CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> '$.title' END AS title,
       CASE WHEN json_type(item, '$.source.name') = 'VARCHAR'
            THEN item ->> '$.source.name' END AS source_name,
       CASE WHEN json_type(item, '$.publishedAt') = 'VARCHAR'
            THEN item ->> '$.publishedAt' END AS published_at,
       CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN item ->> '$.url' END AS url,
       coalesce(json_exists(item, '$.title') AND json_exists(item, '$.source.name')
                AND json_exists(item, '$.publishedAt') AND json_exists(item, '$.url'),
                false) AS is_complete
FROM (
    SELECT response_id, fetched_at, unnest(json_extract(articles, '$[*]')) AS item,
           unnest(range(1, json_array_length(articles)::BIGINT + 1)) AS article_number
    FROM news_replies WHERE json_type(articles) = 'ARRAY'
)
