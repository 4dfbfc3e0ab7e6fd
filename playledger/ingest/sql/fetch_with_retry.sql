WITH $attempts,
outcomes AS (
    SELECT media_id, run_ts, endpoint, page,
           count(document) > 0 AS ok,
           coalesce(min(attempt) FILTER (document IS NOT NULL), 3) AS attempt
    FROM (SELECT DISTINCT media_id, run_ts, endpoint, page FROM api_responses)
    LEFT JOIN attempts USING (media_id, run_ts, endpoint, page)
    GROUP BY ALL
)
SELECT media_id, run_ts, endpoint, page, ok, attempt AS attempts, status,
       CASE WHEN ok THEN body END AS body
FROM outcomes LEFT JOIN attempts USING (media_id, run_ts, endpoint, page, attempt)
