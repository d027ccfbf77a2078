SELECT msg_partition, msg_offset, headline, source_name,
       CASE WHEN regexp_full_match(
                strings['published_at'],
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
            THEN try_cast(strings['published_at'] AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
       END AS published_at,
       strings['url'] AS url
FROM decoded_news WHERE readable
