SELECT DISTINCT * REPLACE (
    fetched_at AT TIME ZONE 'UTC' AS fetched_at, published_at AT TIME ZONE 'UTC' AS published_at
)
FROM news_records
