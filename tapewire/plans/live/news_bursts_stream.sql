WITH mentions AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(headline, '\$([A-Z]+)', 1))) AS symbol
    FROM streamed_headlines
),
pauses AS (
    SELECT symbol, msg_time, headline,
           msg_time > lag(msg_time) OVER (PARTITION BY symbol ORDER BY msg_time) + INTERVAL 6 HOUR
               AS follows_pause
    FROM mentions
)
SELECT symbol, min(msg_time) AS burst_start, max(msg_time) AS burst_end,
       count(*) AS message_count, count(DISTINCT headline) AS headline_count
FROM (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY symbol ORDER BY msg_time) AS burst
    FROM pauses
)
GROUP BY symbol, burst
