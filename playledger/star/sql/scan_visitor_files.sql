WITH $snapshot_files,
$decoded
SELECT media_id, snapshot_ts, visitor_key, ip, country, created_at, last_active_at,
       try_cast(load_count AS INTEGER) AS load_count,
       try_cast(play_count AS INTEGER) AS play_count,
       object ->> 'browser' AS browser,
       object ->> 'browser_version' AS browser_version,
       object ->> 'platform' AS platform,
       CASE object ->> 'is_mobile' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_mobile,
       object ->> 'visitor_name' AS visitor_name,
       object ->> 'visitor_email' AS visitor_email
FROM decoded
WHERE entity = 'visitors'
