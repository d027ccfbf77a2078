SELECT ['source_day', 'source', 'day', 'all'][grouping(source_name, news_date) + 1] AS grain,
       source_name, news_date, count(*) AS article_count,
       count(*) FILTER (sentiment = 'POSITIVE') AS positive_count,
       count(*) FILTER (sentiment = 'NEGATIVE') AS negative_count
FROM (SELECT source_name, title, min(fetched_at)::DATE AS news_date FROM distinct_news GROUP BY ALL)
JOIN word_labels ON text = title
GROUP BY CUBE (source_name, news_date) HAVING article_count > 0
