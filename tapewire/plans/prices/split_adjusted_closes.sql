WITH notices AS (
    SELECT * FROM split_announcements
    WHERE split_date IS NOT NULL AND isfinite(split_ratio) AND split_ratio > 0
    QUALIFY row_number() OVER (
        PARTITION BY symbol, split_date ORDER BY announced_at DESC, announcement_id DESC
    ) = 1
),
noticed AS (
    SELECT symbol, trade_date, close_price, price_ratio,
           (SELECT product(split_ratio) FROM notices
            WHERE notices.symbol = bar.symbol AND split_date > previous_date
              AND split_date <= trade_date) AS due
    FROM day_bars AS bar
),
confirmed AS (
    SELECT *, abs(price_ratio * due - 1) AS miss,
           CASE WHEN miss <= 0.2 AND miss < abs(price_ratio - 1) THEN due END AS announced
    FROM noticed
),
restated AS (
    SELECT *, close_price / coalesce(product(announced) OVER (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ), 1) AS level
    FROM confirmed
),
judged AS (
    SELECT *, quantile_disc(level, 0.5) OVER nearby AS usual,
           CASE WHEN count(*) OVER nearby < 3 OR (level < 10 * usual AND 10 * level > usual)
                THEN level END AS sound
    FROM restated
    WINDOW nearby AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
),
moves AS (
    SELECT *, sound / lag(sound IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date) AS move
    FROM judged
),
guessed AS (
    SELECT *, (
        SELECT min(ratio)
        FROM (
            SELECT unnest([forwards::DOUBLE, 1 / forwards::DOUBLE]) AS ratio, tolerance
            FROM (VALUES (1.5, 0.03), (2, 0.1), (3, 0.1), (4, 0.08), (5, 0.08), (10, 0.1), (20, 0.1))
                 AS usual_ratios(forwards, tolerance)
        )
        WHERE announced IS NULL AND abs(move * ratio - 1) <= tolerance
    ) AS presumed
    FROM moves
)
SELECT symbol, trade_date, close_price, coalesce(announced, presumed) AS split_ratio,
       sound / coalesce(product(presumed) OVER later, 1) AS adjusted_close,
       CASE WHEN sound IS NULL THEN 'misprint'
            WHEN announced IS NOT NULL THEN 'announced_split'
            WHEN presumed IS NOT NULL THEN 'presumed_split'
            WHEN move >= 2 OR move <= 0.5 THEN 'doubtful' END AS finding
FROM guessed
WINDOW later AS (
    PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
)
