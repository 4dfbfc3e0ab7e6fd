WITH $records
SELECT visitor_id, first_snapshot_ts, snapshot_ts, last_active_at,
       int_loads AS load_count, int_plays AS play_count, browser, platform, visitor_email
FROM newest
JOIN (SELECT visitor_id, min(snapshot_ts) AS first_snapshot_ts FROM keyed GROUP BY ALL) USING (visitor_id)
