WITH $snapshot_files,
$decoded
SELECT media_id, snapshot_ts, load_count, play_count, play_rate, hours_watched, engagement, visitors
FROM decoded
WHERE entity = 'media'
