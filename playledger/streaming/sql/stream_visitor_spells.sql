WITH $records,
events AS (
    SELECT *, epoch_us(active_at) - epoch_us(lag(active_at) OVER timeline) > 48 * 3600e6 AS after_gap
    FROM (SELECT DISTINCT visitor_id, active_at FROM keyed WHERE active_at IS NOT NULL)
    WINDOW timeline AS (PARTITION BY visitor_id ORDER BY active_at)
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY visitor_id ORDER BY active_at) AS spell
    FROM events
)
SELECT visitor_id, min(active_at) AS spell_start, max(active_at) AS spell_end, count(*) AS activity_count
FROM numbered
GROUP BY visitor_id, spell
