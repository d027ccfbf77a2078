WITH titles AS (SELECT DISTINCT title FROM news_records WHERE title IS NOT NULL),
names AS (
    SELECT lower(split_part(pair, ' ', 1)) AS name, regexp_extract(pair, '\$([A-Z]+)', 1) AS symbol
    FROM (SELECT title, unnest(regexp_extract_all(title, '[A-Za-z]+ \(\$[A-Z]+\)')) AS pair FROM titles)
    GROUP BY name, symbol
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(DISTINCT title) DESC, symbol) = 1
),
found AS (
    SELECT title, unnest(regexp_extract_all(title, '\$([A-Z]+)', 1)) AS symbol, 'tag' AS way FROM titles
    UNION
    SELECT title, symbol, 'name'
    FROM (SELECT title, unnest(regexp_extract_all(title, '[A-Za-z]+')) AS word FROM titles)
    JOIN names ON name = lower(word)
)
SELECT title, symbol, if(count(*) = 2, 'both', min(way)) AS found_by FROM found GROUP BY title, symbol
