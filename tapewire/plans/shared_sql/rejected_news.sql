SELECT * FROM (
    SELECT response_id,
           CASE WHEN doc IS NULL THEN 'malformed'
                WHEN NOT list_contains(json_keys(doc), 'articles') THEN 'missing_key'
                WHEN json_type(articles) IS DISTINCT FROM 'ARRAY' OR bad_article > 0
                THEN 'bad_field' END AS reason,
           bad_article, CASE WHEN reason = 'missing_key' THEN body END AS details
    FROM news_replies
    LEFT JOIN (
        SELECT response_id, min(article_number) AS bad_article
        FROM article_elements WHERE article_number <= 5 AND NOT is_complete GROUP BY response_id
    ) USING (response_id)
) WHERE reason IS NOT NULL
