SELECT symbol, trade_date,
       CASE WHEN isfinite(COLUMNS('_price$')) THEN COLUMNS('_price$') END,
       volume, fetched_at, record_id
FROM distinct_quotes WHERE trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY trade_date DESC, fetched_at DESC, record_id DESC
) = 1
