-- Each symbol's last fetch of each day that has a usable close, beside its neighbours.
SELECT *, lag(trade_date) OVER by_date AS previous_date,
       close_price / lag(close_price) OVER by_date AS price_ratio,
       lead(close_price) OVER by_date AS next_close,
       row_number() OVER by_date AS bar_number
FROM (
    SELECT * FROM distinct_quotes
    WHERE trade_date IS NOT NULL AND isfinite(close_price) AND close_price > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY fetched_at DESC, record_id DESC
    ) = 1
)
WINDOW by_date AS (PARTITION BY symbol ORDER BY trade_date)
