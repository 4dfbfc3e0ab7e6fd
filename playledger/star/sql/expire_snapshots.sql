WITH $records
SELECT media_id, snapshot_ts,
       CASE WHEN day > max(day) OVER () - 7
                 AND snapshot_ts = max(snapshot_ts) OVER (PARTITION BY media_id, day) THEN 'daily'
            WHEN snapshot_ts = max(snapshot_ts) OVER (PARTITION BY media_id, date_trunc('week', day))
            THEN 'weekly'
            ELSE 'expired' END AS reason,
       count(DISTINCT record_id) AS record_count
FROM records
GROUP BY media_id, snapshot_ts, day
