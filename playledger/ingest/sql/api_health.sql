SELECT run_ts, endpoint,
       count(DISTINCT (media_id, page)) AS requests,
       count(*) AS attempts,
       count(*) FILTER (status IS NULL) AS timeouts,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status >= 400 AND status <> 429) AS errors,
       count(*) FILTER (status < 400 AND (body IS NULL OR NOT json_valid(body))) AS bad_bodies,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(50 * count(elapsed_ms) + 99) // 100] AS p50_ms,
       list(elapsed_ms ORDER BY elapsed_ms NULLS LAST)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms
FROM (SELECT DISTINCT * FROM api_responses)
GROUP BY run_ts, endpoint
