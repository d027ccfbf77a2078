WITH traded AS (SELECT DISTINCT symbol, trade_date FROM quote_records WHERE isodow(trade_date) <= 5),
steps AS (
    SELECT *, lead(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_date FROM traded
)
SELECT symbol, min(day) AS first_missing, max(day) AS last_missing, count(*)::INT AS missing_days
FROM steps JOIN (SELECT DISTINCT trade_date AS day FROM traded) ON day > trade_date AND day < next_date
GROUP BY symbol, trade_date
