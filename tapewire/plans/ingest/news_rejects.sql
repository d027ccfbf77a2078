SELECT * FROM rejected_news
