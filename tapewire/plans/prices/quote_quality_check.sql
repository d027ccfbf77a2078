SELECT record_id, symbol,
       CASE WHEN trade_date IS NULL OR volume IS NULL OR list_count(prices) < 4 THEN 'missing_field'
            WHEN len([price FOR price IN prices IF isfinite(price) AND price > 0]) < 4 THEN 'bad_price'
            WHEN high_price < list_max(prices) OR low_price > list_min(prices) THEN 'bad_range'
            WHEN volume < 0 THEN 'bad_volume'
            WHEN isodow(trade_date) > 5 OR trade_date > fetched_at::DATE THEN 'bad_date' END AS reason
FROM (SELECT *, [open_price, high_price, low_price, close_price] AS prices FROM distinct_quotes)
WHERE reason IS NOT NULL
