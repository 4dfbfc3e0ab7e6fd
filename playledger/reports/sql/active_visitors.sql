WITH $records,
active AS (SELECT DISTINCT visitor_id, timezone('UTC', active_at)::DATE AS day FROM keyed)
SELECT d.day,
       count(DISTINCT visitor_id) FILTER (a.day = d.day) AS active_1d,
       count(DISTINCT visitor_id) FILTER (a.day > d.day - 7) AS active_7d,
       count(DISTINCT visitor_id) AS active_28d,
       active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT day FROM active) AS d JOIN active AS a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
