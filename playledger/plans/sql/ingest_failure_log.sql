WITH $attempts,
requests AS (
    SELECT *, 'media' AS endpoint, 1 AS page FROM id_runs
    UNION ALL
    SELECT media_id, run_ts, 'visitors', unnest(range(1, greatest(max(page), 0) + 2))::INTEGER
    FROM id_runs LEFT JOIN attempts USING (media_id, run_ts)
    GROUP BY media_id, run_ts
),
outcomes AS (
    SELECT media_id, run_ts, endpoint, page, min(attempt) AS success,
           success IS NULL
               OR endpoint = 'visitors' AND arg_min(json_array_length(document), attempt) < 100 AS ends
    FROM requests LEFT JOIN typed_attempts USING (media_id, run_ts, endpoint, page)
    GROUP BY media_id, run_ts, endpoint, page
),
needed AS (
    FROM outcomes
    QUALIFY count(*) FILTER (ends) OVER (
        PARTITION BY media_id, run_ts ORDER BY endpoint, page
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
),
failures AS (SELECT *, unnest(range(1, coalesce(success, 4)))::INTEGER AS attempt FROM needed)
SELECT media_id, run_ts, endpoint, page, attempt,
       CASE WHEN attempts.attempt IS NULL THEN 'error'
            WHEN status IS NULL THEN 'timeout'
            WHEN status >= 400 THEN 'http_status'
            WHEN document IS NULL THEN 'bad_json'
            ELSE 'wrong_shape' END AS cause,
       status, success IS NOT NULL AS recovered
FROM failures LEFT JOIN attempts USING (media_id, run_ts, endpoint, page, attempt)
