SELECT response_id, symbol, fetched_at, body FROM quote_replies WHERE symbol <> ''
