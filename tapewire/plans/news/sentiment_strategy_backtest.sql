WITH known AS (
    SELECT title, min(fetched_at) AT TIME ZONE 'UTC' AS known_at FROM news_records GROUP BY title
),
held AS (
    SELECT symbol, known_at::DATE AS trade_date, sign(sum(if(sentiment = 'POSITIVE', 1, -1))) AS side
    FROM (SELECT known_at, sentiment, unnest(symbols) AS symbol FROM known JOIN word_labels ON text = title)
    WHERE hour(known_at) < 21 GROUP BY ALL
),
days AS (
    SELECT trade_date, count(*) FILTER (side > 0) AS long_count,
           count(*) FILTER (side < 0) AS short_count,
           avg(side * (next_close / close_price - 1)) AS day_return
    FROM held JOIN day_bars USING (symbol, trade_date)
    WHERE side <> 0 AND next_close / close_price BETWEEN 0.7 AND 1.4 GROUP BY trade_date
)
SELECT *, product(1 + day_return) OVER (ORDER BY trade_date) AS equity FROM days
