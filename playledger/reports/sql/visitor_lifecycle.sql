WITH $records,
weeks AS (
    SELECT DISTINCT visitor_id, date_trunc('week', timezone('UTC', active_at))::DATE AS week
    FROM keyed
    WHERE active_at IS NOT NULL
),
states AS (
    SELECT week, is_active, was_active, week = min(week) OVER (PARTITION BY visitor_id) AS is_first
    FROM (SELECT *, true AS is_active FROM weeks)
    FULL JOIN (SELECT visitor_id, week + 7 AS week, true AS was_active FROM weeks)
    USING (visitor_id, week)
)
SELECT week,
       count(is_active) AS active,
       count(is_active) FILTER (is_first) AS "new",
       count(is_active) FILTER (was_active) AS retained,
       count(is_active) FILTER (was_active IS NULL AND NOT is_first) AS returned,
       count(was_active) FILTER (is_active IS NULL) AS lapsed,
       week <= (SELECT max(day) FROM records) AS is_observed
FROM states
GROUP BY week
