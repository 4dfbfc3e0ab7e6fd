WITH $snapshot_files,
$states
SELECT media_id, day,
       count(*) FILTER (entity = 'media') AS media_files,
       count(*) FILTER (entity = 'visitors') AS visitor_files,
       CASE WHEN media_files > visitor_files THEN 'no_visitors'
            WHEN media_files < visitor_files THEN 'no_stats'
            WHEN max(last_run) IS NULL OR max(last_run) < max(snapshot_ts) THEN 'state_behind'
            ELSE 'complete' END AS status
FROM snapshot_files LEFT JOIN states USING (media_id)
GROUP BY media_id, day
