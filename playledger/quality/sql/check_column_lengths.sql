WITH limits(table_name, columns, max_allowed) AS (
    VALUES ('dim_media', ['media_id'], 50),
           ('dim_visitor', ['first_seen_at', 'last_active_at', 'browser_version'], 50),
           ('dim_visitor', ['browser', 'platform'], 100),
           ('dim_visitor', ['visitor_id', 'visitor_name', 'visitor_email'], 200),
           ('fact_engagement', ['media_id', 'last_active_at'], 50),
           ('fact_engagement', ['visitor_id'], 200)
),
staged AS (
    SELECT 'dim_media' AS table_name, to_json(t) AS fields FROM staged_media AS t
    UNION ALL
    SELECT 'dim_visitor', to_json(t) FROM staged_visitors AS t
    UNION ALL
    SELECT 'fact_engagement', to_json(t) FROM staged_facts AS t
)
SELECT table_name, column_name, max_allowed,
       count(*) FILTER (length(fields ->> column_name) > max_allowed) AS too_long,
       max(length(fields ->> column_name))::INTEGER AS longest
FROM (SELECT table_name, unnest(columns) AS column_name, max_allowed FROM limits)
LEFT JOIN staged USING (table_name)
GROUP BY ALL
