WITH $records,
visitors AS (
    SELECT visitor_id, max(plausible_loads) AS loads, loads >= 50 AND max(plausible_plays) = 0 AS is_silent
    FROM keyed GROUP BY visitor_id
)
SELECT ip, count(*) AS visitor_count, count(*) FILTER (is_silent) AS silent_visitors,
       silent_visitors / visitor_count AS silent_share,
       (sum(loads) FILTER (is_silent))::BIGINT AS silent_loads
FROM (SELECT DISTINCT visitor_id, ip FROM keyed WHERE ip <> '') JOIN visitors USING (visitor_id)
GROUP BY ip
HAVING silent_visitors > 0
