WITH $records,
lists AS (
    SELECT day, media_id, list(DISTINCT visitor_id ORDER BY visitor_id) AS members
    FROM (FROM records QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY media_id, day))
    WHERE visitor_id IS NOT NULL
    GROUP BY ALL
)
SELECT day, media_id, len(members) AS visitor_count,
       count(*) OVER alike AS copies, min(media_id) OVER alike AS first_media_id
FROM lists
WINDOW alike AS (PARTITION BY day, members)
