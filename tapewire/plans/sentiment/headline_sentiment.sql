SELECT record_id, title, sentiment FROM distinct_news LEFT JOIN word_labels ON text = title
