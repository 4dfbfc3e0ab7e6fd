WITH attempts AS (
    SELECT DISTINCT media_id, run_ts, endpoint, page, attempt,
           CASE WHEN status IS NULL THEN 'timeouts'
                WHEN status = 429 THEN 'throttled'
                WHEN status >= 400 THEN 'errors'
                WHEN NOT coalesce(json_valid(body), false) THEN 'bad_bodies' END AS failure
    FROM api_responses
)
SELECT a.endpoint, a.attempt, a.failure,
       count(*) AS failed,
       count(b.attempt) AS retried,
       count(b.attempt) FILTER (b.failure IS NULL) AS recovered,
       recovered / nullif(retried, 0) AS recovery_rate
FROM attempts a
LEFT JOIN attempts b
    ON a.media_id = b.media_id AND a.run_ts = b.run_ts AND a.endpoint = b.endpoint
   AND a.page = b.page AND a.attempt + 1 = b.attempt
WHERE a.failure IS NOT NULL
GROUP BY a.endpoint, a.attempt, a.failure
