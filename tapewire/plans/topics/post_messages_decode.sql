SELECT msg_partition, msg_offset, strings['subreddit'] AS subreddit, strings['title'] AS title,
       integers['score'] AS score, strings['url'] AS url,
       CASE WHEN floor(numbers['created_utc']) BETWEEN 0 AND 253402300799
            THEN make_timestamp(floor(numbers['created_utc'])::BIGINT * 1000000) END AS created_at
FROM typed_messages WHERE topic = 'stock_reddit' AND readable
