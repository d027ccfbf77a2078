WITH mentions AS (
    SELECT record_id, published_at,
           unnest(list_distinct(regexp_extract_all(title, '\$([A-Z]+)', 1))) AS symbol
    FROM distinct_news WHERE published_at IS NOT NULL
),
instants AS (
    SELECT symbol, fetched_at, arg_min(close_price, record_id) AS first_close,
           arg_max(close_price, record_id) AS last_close
    FROM distinct_quotes WHERE isfinite(close_price) AND close_price > 0 GROUP BY ALL
)
SELECT record_id, mentions.symbol, earlier.last_close AS price_before,
       earlier.fetched_at AS before_time, later.first_close AS price_after,
       later.fetched_at AS after_time
FROM mentions
ASOF LEFT JOIN instants AS earlier
    ON earlier.symbol = mentions.symbol AND published_at >= earlier.fetched_at
ASOF LEFT JOIN instants AS later ON later.symbol = mentions.symbol AND published_at < later.fetched_at
