SELECT response_id, fetched_at, body FROM news_replies
