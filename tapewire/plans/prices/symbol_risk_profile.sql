WITH moves AS (
    SELECT symbol, trade_date, price_ratio,
           avg(price_ratio) OVER (PARTITION BY trade_date) AS market,
           product(price_ratio) OVER (PARTITION BY symbol ORDER BY trade_date) AS wealth
    FROM day_bars WHERE price_ratio BETWEEN 0.7 AND 1.4
),
peaks AS (
    SELECT *, greatest(1, max(wealth) OVER (PARTITION BY symbol ORDER BY trade_date)) AS peak
    FROM moves
)
SELECT symbol, count(*) AS return_count,
       CASE WHEN max(market) > min(market) THEN regr_slope(price_ratio, market) END AS beta,
       list_sort(list(price_ratio))[(count(*) + 19) // 20] - 1 AS bad_day_return,
       min(wealth / peak) AS trough_share
FROM peaks GROUP BY symbol HAVING count(*) >= 20
