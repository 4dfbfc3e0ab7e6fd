WITH RECURSIVE sightings AS (
    SELECT DISTINCT visitor_key AS node, lower(trim(visitor_email, ' ')) AS email, ip
    FROM visitor_records WHERE visitor_key <> ''
),
nodes AS (SELECT DISTINCT node FROM sightings),
spokes AS (
    SELECT node, min(node) OVER (PARTITION BY email) AS other FROM sightings WHERE email <> ''
    UNION
    SELECT node, min(node) OVER (PARTITION BY ip) FROM sightings WHERE ip <> ''
    QUALIFY count(DISTINCT node) OVER (PARTITION BY ip) <= 5
),
links AS (SELECT node, other FROM spokes UNION SELECT other, node FROM spokes),
$components
SELECT node AS visitor_id, component AS identity_id, count(*) OVER (PARTITION BY component) AS identity_size
FROM components
