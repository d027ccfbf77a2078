-- Each daily close beside the median of the five around it.
SELECT symbol, trade_date, record_id, close_price,
       quantile_disc(close_price, 0.5) OVER nearby AS usual_close,
       count(*) OVER nearby >= 3
           AND (close_price >= 10 * usual_close OR 10 * close_price <= usual_close) AS is_misprint
FROM day_bars
WINDOW nearby AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
