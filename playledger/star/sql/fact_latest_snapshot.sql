WITH $records
SELECT media_id, snapshot_ts, visitor_id, date, int_plays AS play_count, int_loads AS load_count
FROM records
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY media_id)
