SELECT *, count(*) OVER variants AS variant_count,
       count(DISTINCT sentiment) OVER variants > 1 AS labels_differ
FROM (
    SELECT *, lower(trim(regexp_replace(headline, '[\s\v]+', ' ', 'g'), ' ')) AS folded_headline
    FROM stored_sentiments
)
WINDOW variants AS (PARTITION BY folded_headline)
QUALIFY variant_count > 1
