SELECT * FROM (
    SELECT 'quotes' AS feed, 'landed' AS stage, count(*) AS row_count FROM quote_responses
    UNION ALL SELECT 'quotes', 'rejected', count(*) FROM rejected_quotes
    UNION ALL SELECT 'quotes', 'published', count(*) FROM accepted_quotes
    UNION ALL SELECT 'quotes', 'stored', count(*) FROM accepted_quotes
    UNION ALL SELECT 'news', 'landed', count(*) FROM news_responses
    UNION ALL SELECT 'news', 'rejected', count(*) FROM rejected_news
    UNION ALL SELECT 'news', 'published', count(*) FROM accepted_articles
    UNION ALL SELECT 'news', 'stored', count(DISTINCT title) FROM accepted_articles
    UNION ALL SELECT 'posts', 'landed', count(*) FROM post_listings
    UNION ALL SELECT 'posts', 'published', count(*) FROM published_posts
)
WHERE row_count > 0
