SELECT m.media_id, m.snapshot_ts, count(DISTINCT v.record_id) AS record_count,
       CASE WHEN record_count > 0 THEN greatest(max(m.landed_at), max(v.landed_at)) END AS complete_at
FROM media_records AS m
LEFT JOIN visitor_records AS v
    ON m.media_id = v.media_id AND v.snapshot_ts BETWEEN m.snapshot_ts AND m.snapshot_ts + INTERVAL 600 SECOND
GROUP BY m.media_id, m.snapshot_ts
