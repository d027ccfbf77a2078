SELECT symbol, trade_date, volume, (sum(volume) OVER earlier)::DOUBLE / 20 AS usual_volume,
       volume / usual_volume AS volume_ratio
FROM day_bars WHERE volume > 0
WINDOW earlier AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER earlier = 20 AND 20 * volume::HUGEINT >= 3 * sum(volume) OVER earlier
