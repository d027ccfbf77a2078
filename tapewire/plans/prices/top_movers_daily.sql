SELECT trade_date, 'up' AS direction,
       row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio DESC, symbol)::INT AS place,
       symbol, close_price, price_ratio
FROM day_bars WHERE price_ratio > 1 QUALIFY place <= 10
UNION ALL
SELECT trade_date, 'down',
       row_number() OVER (PARTITION BY trade_date ORDER BY price_ratio, symbol)::INT AS place,
       symbol, close_price, price_ratio
FROM day_bars WHERE price_ratio < 1 QUALIFY place <= 10
