SELECT DISTINCT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at) FROM quote_records
