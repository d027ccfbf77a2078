WITH archived AS (SELECT symbol, trade_date, close_price AS archive_close FROM day_bars),
replied AS (
    SELECT symbol, try_cast(day AS DATE) AS trade_date,
           arg_max(close_price, (fetched_at, response_id)) AS reply_close
    FROM reply_bars
    WHERE symbol <> '' AND is_sound AND regexp_full_match(day, '\d{4}-\d\d-\d\d')
    GROUP BY ALL HAVING trade_date IS NOT NULL AND reply_close > 0
),
sent AS (
    SELECT symbol, trade_date, arg_max(numbers['close'], message_order) AS topic_close
    FROM decoded_prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND numbers['close'] > 0
    GROUP BY ALL
)
SELECT symbol, trade_date, archive_close, reply_close, topic_close,
       greatest(archive_close, reply_close, topic_close)
           / least(archive_close, reply_close, topic_close) - 1 AS spread
FROM archived FULL JOIN replied USING (symbol, trade_date) FULL JOIN sent USING (symbol, trade_date)
WHERE spread > 0.01
