SELECT response_id, symbol, fetched_at, day AS trade_date,
       open_price, high_price, low_price, close_price, volume
FROM reply_bars WHERE is_latest AND is_sound AND symbol <> ''
