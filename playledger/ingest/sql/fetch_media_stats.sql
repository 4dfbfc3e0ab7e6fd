WITH $attempts,
snapshot_objects AS (
    SELECT media_id, run_ts, arg_min(document, attempt) AS object
    FROM typed_attempts
    WHERE endpoint = 'media' AND page = 1
    GROUP BY ALL
),
$decoded
SELECT media_id, run_ts, object IS NOT NULL AS ok,
       load_count, play_count, play_rate, hours_watched, engagement, visitors
FROM id_runs LEFT JOIN decoded USING (media_id, run_ts)
