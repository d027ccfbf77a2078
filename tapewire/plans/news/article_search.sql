WITH listed AS (
    SELECT response_id, fetched_at, unnest(json_extract(articles, '$[*]')) AS item,
           unnest(range(json_array_length(articles)::BIGINT)) AS place
    FROM news_replies WHERE json_type(articles) = 'ARRAY'
),
latest AS (
    SELECT item ->> '$.url' AS url,
           CASE WHEN json_type(item, '$.title') = 'VARCHAR' THEN item ->> '$.title' END AS title,
           CASE WHEN json_type(item, '$.description') = 'VARCHAR'
                THEN item ->> '$.description' END AS description
    FROM listed WHERE json_type(item, '$.url') = 'VARCHAR'
    QUALIFY row_number() OVER (
        PARTITION BY url ORDER BY fetched_at DESC, response_id DESC, place
    ) = 1
),
worded AS (
    SELECT *, len(words) AS size, count(*) OVER () AS total, avg(len(words)) OVER () AS usual
    FROM (SELECT *, regexp_extract_all(concat_ws(' ', title, description), '[A-Za-z]+') AS words FROM latest)
),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY word) AS holders
    FROM (
        SELECT url, title, size, total, usual, lower(spelt) AS word, count(*) AS repeats
        FROM (SELECT *, unnest(words) AS spelt FROM worded) GROUP BY ALL
    )
),
asked AS (
    SELECT search_text, unnest(string_split(search_text, ' ')) AS word
    FROM (SELECT unnest(['stocks', 'profit warning', 'dividend outlook']) AS search_text)
),
matches AS (
    SELECT search_text, url, title,
           sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * 2.2 * repeats / (repeats + 0.3 + 0.9 * size / usual)) AS relevance
    FROM asked JOIN postings USING (word) GROUP BY ALL
)
SELECT search_text,
       row_number() OVER (PARTITION BY search_text ORDER BY round(relevance, 9) DESC, url)::INT AS place,
       url, title, relevance
FROM matches QUALIFY place <= 20
