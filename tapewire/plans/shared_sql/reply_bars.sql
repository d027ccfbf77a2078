-- Every member of every daily series; is_sound says whether its five numbers are there.
SELECT response_id, symbol, fetched_at, day, json_type(bar) AS bar_type,
       prices[1] AS open_price, prices[2] AS high_price, prices[3] AS low_price,
       prices[4] AS close_price, volume,
       list_count(prices) = 4 AND volume IS NOT NULL AS is_sound,
       day = max(day) OVER (PARTITION BY response_id) AS is_latest
FROM (
    SELECT *,
           [CASE WHEN regexp_full_match(text, '[+-]?\d+(\.\d+)?([eE][+-]?\d+)?') THEN text::DOUBLE END
            FOR text IN [bar ->> '$."1. open"', bar ->> '$."2. high"',
                         bar ->> '$."3. low"', bar ->> '$."4. close"']] AS prices,
           CASE WHEN regexp_full_match(bar ->> '$."5. volume"', '[+-]?\d+')
                THEN try_cast(bar ->> '$."5. volume"' AS BIGINT) END AS volume
    FROM (
        SELECT response_id, symbol, fetched_at,
               unnest(json_keys(series)) AS day, unnest(json_extract(series, '$.*')) AS bar
        FROM quote_replies WHERE json_type(series) = 'OBJECT'
    )
)
