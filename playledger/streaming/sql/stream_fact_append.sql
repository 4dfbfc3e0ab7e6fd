WITH $snapshot_files,
$decoded
SELECT media_id, snapshot_ts, visitor_key AS visitor_id, date::VARCHAR AS date,
       try_cast(load_count AS INTEGER) AS load_count, try_cast(play_count AS INTEGER) AS play_count,
       last_active_at
FROM decoded
WHERE entity = 'visitors'
