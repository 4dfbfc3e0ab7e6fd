WITH $stats,
listed AS (SELECT media_id, count(*) AS listings FROM media_list WHERE media_id <> '' GROUP BY ALL),
fetched AS (
    SELECT media_id, count(*) AS snapshots, max(snapshot_ts) AS newest_ts, max(day) AS newest_day
    FROM stats GROUP BY ALL
)
SELECT media_id, coalesce(listings, 0) AS times_listed, coalesce(snapshots, 0) AS snapshot_count,
       newest_ts,
       CASE WHEN listings IS NULL THEN 'unlisted'
            WHEN snapshots IS NULL THEN 'never_fetched'
            WHEN newest_day < (SELECT max(day) FROM stats) THEN 'stale'
            ELSE 'current' END AS status
FROM listed FULL JOIN fetched USING (media_id)
