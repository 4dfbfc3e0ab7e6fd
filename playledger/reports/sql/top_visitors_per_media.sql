WITH $records,
listed AS (
    SELECT * FROM records
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY media_id)
        AND row_number() OVER (PARTITION BY media_id, visitor_id ORDER BY recency DESC) = 1
)
SELECT media_id,
       (row_number() OVER (PARTITION BY media_id ORDER BY int_plays DESC NULLS LAST, visitor_id))::INTEGER AS place,
       visitor_id, browser, platform, int_plays AS play_count
FROM listed
WHERE visitor_id IS NOT NULL
QUALIFY place <= 5
