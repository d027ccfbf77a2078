WITH judged AS (
    SELECT * EXCLUDE (keys), row_number() OVER (PARTITION BY symbol ORDER BY reply_id) AS attempt,
           CASE WHEN error_text IS NOT NULL THEN 'failed'
                WHEN 'Time Series (Daily)' IN keys THEN 'answered'
                WHEN 'Note' IN keys THEN 'throttled' ELSE 'invalid' END AS status
    FROM (SELECT *, try(json_keys(body)) AS keys FROM provider_replies)
),
made AS (
    SELECT * FROM judged
    QUALIFY attempt <= coalesce(
        min(attempt) FILTER (status IN ('answered', 'invalid')) OVER (PARTITION BY symbol), attempt
    )
),
calls AS (
    SELECT symbol, coalesce(attempt, 1)::INT AS attempt, coalesce(status, 'no_reply') AS status,
           reply_id, body, error_text
    FROM (SELECT DISTINCT symbol FROM quote_records WHERE symbol <> '') LEFT JOIN made USING (symbol)
)
SELECT symbol, attempt,
       12 * (row_number() OVER (ORDER BY attempt, symbol) - 1) + 60 * (attempt - 1) AS call_second,
       status, reply_id, body, error_text
FROM calls
