SELECT response_id, max(day) AS trade_date, count(*)::INT AS bar_count,
       max(CASE WHEN bar_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN bar_type = 'VARCHAR' THEN 'string' ELSE coalesce(lower(bar_type), 'null') END)
           FILTER (is_latest) AS bar_type
FROM reply_bars GROUP BY response_id
