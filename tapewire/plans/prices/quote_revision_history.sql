WITH changes AS (
    SELECT * FROM distinct_quotes WHERE trade_date IS NOT NULL AND isfinite(close_price)
    WINDOW fetches AS (PARTITION BY symbol, trade_date ORDER BY fetched_at, record_id)
    QUALIFY close_price IS DISTINCT FROM lag(close_price) OVER fetches
         OR volume IS DISTINCT FROM lag(volume) OVER fetches
)
SELECT symbol, trade_date, (row_number() OVER versions)::INT AS version_number, close_price, volume,
       fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY symbol, trade_date ORDER BY fetched_at, record_id)
