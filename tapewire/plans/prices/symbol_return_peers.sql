WITH moves AS (
    SELECT symbol, trade_date, price_ratio AS ratio, count(*) OVER (PARTITION BY symbol) AS own_days
    FROM day_bars WHERE price_ratio BETWEEN 0.7 AND 1.4
),
pairs AS (
    SELECT ours.symbol, theirs.symbol AS peer, count(*) AS shared_days,
           corr(ours.ratio, theirs.ratio) AS correlation
    FROM moves AS ours JOIN moves AS theirs USING (trade_date)
    WHERE ours.symbol <> theirs.symbol
    GROUP BY ours.symbol, theirs.symbol
    HAVING count(*) >= 10 AND 2 * count(*) >= max(ours.own_days)
       AND min(ours.ratio) < max(ours.ratio) AND min(theirs.ratio) < max(theirs.ratio)
)
SELECT symbol,
       row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer)::INT AS place,
       peer, shared_days, correlation
FROM pairs QUALIFY place <= 5
