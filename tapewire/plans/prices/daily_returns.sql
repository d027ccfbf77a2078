SELECT symbol, trade_date, close_price, previous_date, price_ratio - 1 AS daily_return FROM day_bars
