SELECT * FROM accepted_articles
