SELECT symbol, trade_date,
       CASE WHEN bar_number >= 5 THEN avg(close_price) OVER (by_date ROWS 4 PRECEDING) END AS mean_5,
       CASE WHEN bar_number >= 20 THEN avg(close_price) OVER (by_date ROWS 19 PRECEDING) END AS mean_20,
       list_reduce(list(close_price) OVER by_date,
                   lambda average, close: 2 / 21 * close + 19 / 21 * average) AS ema_20,
       CASE WHEN bar_number >= 21
            THEN stddev_samp(price_ratio - 1) OVER (by_date ROWS 19 PRECEDING) END AS volatility_20
FROM day_bars
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
