WITH $records,
names AS (
    SELECT ['ip_address', 'country', 'first_seen_at', 'last_active_at', 'load_count', 'play_count',
            'browser', 'browser_version', 'platform', 'is_mobile', 'visitor_name',
            'visitor_email'] AS names
),
pairs AS (
    SELECT unnest((SELECT names FROM names)) AS column_name,
           unnest([s.ip_address, s.country, s.first_seen_at, s.last_active_at, s.load_count::TEXT,
                   s.play_count::TEXT, s.browser, s.browser_version, s.platform, s.is_mobile::TEXT,
                   s.visitor_name, s.visitor_email]) AS stored,
           unnest([n.ip, n.country, n.created_at, n.last_active_at, n.int_loads::TEXT,
                   n.int_plays::TEXT, n.browser, n.browser_version, n.platform, n.is_mobile::TEXT,
                   n.visitor_name, n.visitor_email]) AS fresh
    FROM staged_visitors s JOIN newest n USING (visitor_id)
)
SELECT column_name,
       count(pairs.column_name) AS compared,
       count(*) FILTER (stored <> fresh) AS changed,
       count(fresh) FILTER (stored IS NULL) AS filled,
       count(stored) FILTER (fresh IS NULL) AS cleared
FROM (SELECT unnest(names) AS column_name FROM names) LEFT JOIN pairs USING (column_name)
GROUP BY ALL
