WITH $records,
visitors AS (
    SELECT visitor_id, active_at AS last_active,
           coalesce(plausible_loads, 0) AS loads, coalesce(plausible_plays, 0) AS plays
    FROM newest
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_active NULLS FIRST) - 1) // count(*) OVER ())::INTEGER AS recency_tier,
       (1 + 5 * (rank() OVER (ORDER BY loads) - 1) // count(*) OVER ())::INTEGER AS load_tier,
       (1 + 5 * (rank() OVER (ORDER BY plays) - 1) // count(*) OVER ())::INTEGER AS play_tier
FROM visitors
