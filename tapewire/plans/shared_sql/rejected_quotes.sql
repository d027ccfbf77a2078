SELECT response_id,
       CASE WHEN symbol = '' THEN 'bad_field'
            WHEN doc IS NULL THEN 'malformed'
            WHEN NOT list_contains(json_keys(doc), 'Time Series (Daily)') THEN 'missing_key'
            WHEN series IS NULL OR series::VARCHAR IN ('null', '{}') THEN 'empty_series'
            ELSE 'bad_field' END AS reason,
       CASE WHEN reason = 'missing_key' THEN body END AS details
FROM quote_replies ANTI JOIN accepted_quotes USING (response_id)
