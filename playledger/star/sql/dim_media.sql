-- Leaves out ingested_at, the time of the run.
WITH $snapshot_files,
$decoded
SELECT media_id, try_cast(play_count AS INTEGER) AS play_count, play_rate,
       hours_watched AS total_watch_time, engagement AS avg_engagement_rate,
       try_cast(visitors AS INTEGER) AS visitor_count, try_cast(load_count AS INTEGER) AS load_count
FROM decoded SEMI JOIN media_list USING (media_id)
WHERE entity = 'media'
QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY snapshot_ts DESC) = 1
