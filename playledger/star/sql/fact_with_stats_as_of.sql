SELECT v.record_id, v.media_id, v.snapshot_ts, v.visitor_key AS visitor_id, m.snapshot_ts AS stats_ts,
       try_cast(m.play_count AS INTEGER) AS media_plays, try_cast(m.load_count AS INTEGER) AS media_loads
FROM (SELECT DISTINCT * FROM visitor_records) AS v
ASOF LEFT JOIN media_records AS m ON v.media_id = m.media_id AND v.snapshot_ts >= m.snapshot_ts
