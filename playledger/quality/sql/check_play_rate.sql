SELECT DISTINCT media_id, snapshot_ts, CASE WHEN isfinite(m.play_rate) THEN m.play_rate END AS play_rate,
       CASE WHEN m.play_rate IS NULL THEN 'missing'
            WHEN isnan(m.play_rate) THEN 'not_a_number'
            WHEN m.play_rate < 0 THEN 'below'
            WHEN m.play_rate > 1 THEN 'above' END AS reason
FROM media_records AS m
WHERE reason IS NOT NULL
