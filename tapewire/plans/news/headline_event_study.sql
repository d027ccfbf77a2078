WITH known AS (
    SELECT title, min(fetched_at) AT TIME ZONE 'UTC' AS known_at FROM news_records GROUP BY title
),
mentions AS (
    SELECT known_at, sentiment, unnest(symbols) AS symbol FROM known JOIN word_labels ON text = title
),
closes AS (SELECT symbol, bar_number, trade_date + INTERVAL 21 HOUR AS closed_at FROM day_bars),
events AS (
    SELECT closes.symbol, bar_number AS event_number, sum(if(sentiment = 'POSITIVE', 1, -1)) AS balance
    FROM mentions ASOF JOIN closes ON mentions.symbol = closes.symbol AND known_at < closed_at
    GROUP BY ALL HAVING balance <> 0
),
excesses AS (
    SELECT symbol, bar_number, price_ratio - avg(price_ratio) OVER (PARTITION BY trade_date) AS excess
    FROM day_bars WHERE price_ratio BETWEEN 0.7 AND 1.4
),
means AS (
    SELECT if(balance > 0, 'POSITIVE', 'NEGATIVE') AS sentiment,
           (bar_number - event_number)::INT AS bar_offset,
           count(*) AS event_count, avg(excess) AS mean_excess
    FROM events JOIN excesses USING (symbol) WHERE abs(bar_number - event_number) <= 5 GROUP BY ALL
)
SELECT *, sum(mean_excess) OVER (PARTITION BY sentiment ORDER BY bar_offset) AS cumulative_excess
FROM means
