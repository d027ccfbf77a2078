WITH tones AS (
    SELECT symbol, trade_date, sum(if(sentiment = 'POSITIVE', 1, -1)) AS tone
    FROM (
        SELECT *, unnest(symbols) AS symbol
        FROM (SELECT DISTINCT title, published_at::DATE AS trade_date FROM distinct_news)
        JOIN word_labels ON text = title
    )
    GROUP BY ALL
)
SELECT symbol, count(*) AS day_count,
       CASE WHEN count(DISTINCT tone) > 1 AND count(DISTINCT next_return) > 1
            THEN corr(tone, next_return) END AS correlation
FROM (SELECT *, next_close / close_price - 1 AS next_return FROM day_bars WHERE next_close > 0)
JOIN tones USING (symbol, trade_date)
GROUP BY symbol HAVING day_count >= 3
