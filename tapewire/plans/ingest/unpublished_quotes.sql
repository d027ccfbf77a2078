SELECT response_id, symbol, trade_date, fetched_at FROM accepted_quotes AS quote
WHERE NOT EXISTS (
    SELECT 1 FROM decoded_prices AS sent
    WHERE sent.symbol = quote.symbol AND sent.strings['date'] = quote.trade_date
)
