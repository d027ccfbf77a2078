WITH lists AS (
    SELECT subreddit, listing_id,
           lag(listing_id) OVER (PARTITION BY subreddit ORDER BY min(fetched_at), listing_id)
               AS previous_listing_id
    FROM listed_posts GROUP BY subreddit, listing_id
),
tops AS (SELECT subreddit, listing_id, url FROM ranked_posts WHERE place <= 5 AND url IS NOT NULL),
now AS (SELECT lists.*, url FROM lists JOIN tops USING (subreddit, listing_id)),
earlier AS (
    SELECT lists.*, url
    FROM lists JOIN tops ON tops.subreddit = lists.subreddit AND tops.listing_id = previous_listing_id
)
SELECT subreddit, listing_id, url, 'entered' AS movement, previous_listing_id
FROM (SELECT * FROM now EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT subreddit, listing_id, url, 'left', previous_listing_id
FROM (SELECT * FROM earlier EXCEPT SELECT * FROM now)
