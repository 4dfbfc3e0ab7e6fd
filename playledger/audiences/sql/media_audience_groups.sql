WITH RECURSIVE listed AS (
    SELECT DISTINCT media_id AS node, nullif(visitor_key, '') AS visitor FROM visitor_records
),
nodes AS (SELECT DISTINCT node FROM listed),
links AS (SELECT DISTINCT a.node, b.node AS other FROM listed AS a JOIN listed AS b USING (visitor)),
$components,
sizes AS (
    SELECT component, count(DISTINCT node) AS group_media, count(DISTINCT visitor) AS group_visitors
    FROM components JOIN listed USING (node) GROUP BY component
)
SELECT node AS media_id, component AS group_id, group_media, group_visitors
FROM components JOIN sizes USING (component)
