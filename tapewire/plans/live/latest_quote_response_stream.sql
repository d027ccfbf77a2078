SELECT symbol, trade_date, open_price, high_price, low_price, close_price, volume, response_id
FROM accepted_quotes
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY trade_date DESC, fetched_at DESC, response_id DESC
) = 1
