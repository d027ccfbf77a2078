SELECT spelling, record_count, first_value(spelling) OVER most_used AS usual_spelling,
       first_value(record_count) OVER most_used AS usual_count
FROM (
    SELECT source_name AS spelling, count(DISTINCT record_id) AS record_count
    FROM news_records WHERE source_name IS NOT NULL GROUP BY source_name
)
WINDOW most_used AS (
    PARTITION BY lower(trim(regexp_replace(spelling, '[\s\v]+', ' ', 'g'), ' '))
    ORDER BY record_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
