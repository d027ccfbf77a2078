WITH RECURSIVE pairs AS (SELECT DISTINCT title, url FROM news_records WHERE title IS NOT NULL),
links AS (SELECT DISTINCT a.title, b.title AS other FROM pairs AS a JOIN pairs AS b USING (url)),
reached AS (
    SELECT title, min(record_id) AS record_id FROM news_records WHERE title IS NOT NULL GROUP BY title
    UNION SELECT other, record_id FROM reached JOIN links USING (title)
),
stories AS (SELECT title, min(record_id) AS story_id FROM reached GROUP BY title),
sizes AS (
    SELECT story_id, count(DISTINCT title) AS title_count, count(DISTINCT url) AS url_count
    FROM stories JOIN pairs USING (title) GROUP BY story_id
)
SELECT title, story_id, title_count, url_count FROM stories JOIN sizes USING (story_id)
