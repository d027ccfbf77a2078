SELECT symbol, day::DATE AS trade_date, open_price, high_price, low_price, close_price, volume,
       response_id, count(*) OVER (PARTITION BY symbol, day) AS times_seen
FROM reply_bars
WHERE symbol <> '' AND is_sound AND regexp_full_match(day, '\d{4}-\d\d-\d\d')
  AND try_cast(day AS DATE) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, day ORDER BY fetched_at DESC, response_id DESC) = 1
