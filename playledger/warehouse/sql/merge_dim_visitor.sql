WITH $records
SELECT visitor_id, created_at AS first_seen_at, last_active_at,
       int_loads AS load_count, int_plays AS play_count,
       browser, browser_version, platform, is_mobile, visitor_name, visitor_email,
       if(visitor_id IN (SELECT visitor_id FROM staged_visitors), 'updated', 'inserted') AS action
FROM newest
UNION ALL
SELECT visitor_id, first_seen_at, last_active_at, load_count, play_count,
       browser, browser_version, platform, is_mobile, visitor_name, visitor_email, 'kept'
FROM staged_visitors ANTI JOIN newest USING (visitor_id)
