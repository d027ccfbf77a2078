WITH incoming AS (
    SELECT symbol, trade_date, arg_max(numbers['close'], message_order) AS new_close,
           max(msg_time) AS sent_at
    FROM decoded_prices WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND numbers['close'] > 0
    GROUP BY ALL
),
merged AS (
    SELECT *, CASE WHEN fetched_at IS NULL THEN 'inserted'
                   WHEN sent_at > fetched_at THEN 'updated' ELSE 'kept' END AS outcome
    FROM day_bars FULL JOIN incoming USING (symbol, trade_date)
)
SELECT symbol, trade_date, if(outcome = 'kept', close_price, new_close) AS close_price,
       if(outcome = 'kept', fetched_at, sent_at) AS as_of, outcome
FROM merged
