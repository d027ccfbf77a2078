SELECT record_id, title, source_name, fetched_at, sentiment
FROM distinct_news JOIN word_labels ON text = title
QUALIFY row_number() OVER (PARTITION BY title ORDER BY fetched_at DESC, record_id DESC) = 1
