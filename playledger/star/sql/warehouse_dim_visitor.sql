-- Leaves out ingested_at, the time of the run.
WITH $records
SELECT visitor_id, created_at AS first_seen_at, last_active_at,
       int_loads AS load_count, int_plays AS play_count,
       browser, browser_version, platform, is_mobile, visitor_name, visitor_email
FROM newest
