SELECT title, count(DISTINCT source_name) AS source_count, count(DISTINCT url) AS url_count,
       first(source_name ORDER BY published_at, source_name) AS first_source,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM distinct_news WHERE title IS NOT NULL AND source_name IS NOT NULL AND published_at IS NOT NULL
GROUP BY title HAVING source_count >= 2
