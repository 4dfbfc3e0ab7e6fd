-- Leaves out ingested_at, the time of the run, and the surrogate engagement_id.
WITH $snapshot_files,
$decoded
SELECT media_id, visitor_key AS visitor_id, date,
       try_cast(play_count AS INTEGER) AS play_count, try_cast(load_count AS INTEGER) AS load_count
FROM decoded SEMI JOIN media_list USING (media_id)
WHERE entity = 'visitors'
