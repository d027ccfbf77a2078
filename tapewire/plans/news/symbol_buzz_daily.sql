WITH titles AS (
    SELECT true AS is_news, title, min(fetched_at)::DATE AS buzz_date FROM distinct_news GROUP BY title
    UNION ALL SELECT false, title, min(fetched_at)::DATE FROM listed_posts GROUP BY title
),
buzz AS (
    SELECT symbol, buzz_date, count(*) FILTER (is_news) AS news_titles,
           count(*) FILTER (is_news AND sentiment = 'POSITIVE') AS news_positive,
           count(*) FILTER (NOT is_news) AS post_titles,
           count(*) FILTER (NOT is_news AND sentiment = 'POSITIVE') AS post_positive
    FROM (SELECT *, unnest(symbols) AS symbol FROM titles JOIN word_labels ON text = title)
    GROUP BY ALL
)
SELECT buzz.*, close_price
FROM buzz LEFT JOIN day_bars AS bar ON bar.symbol = buzz.symbol AND trade_date = buzz_date
