SELECT symbol, date_trunc('week', trade_date)::DATE AS week_start,
       first(CASE WHEN isfinite(open_price) THEN open_price END ORDER BY trade_date) AS open_price,
       max(high_price) FILTER (isfinite(high_price)) AS high_price,
       min(low_price) FILTER (isfinite(low_price)) AS low_price,
       last(close_price ORDER BY trade_date) AS close_price,
       sum(volume)::BIGINT AS volume, count(*)::INT AS bar_count
FROM day_bars GROUP BY symbol, week_start
