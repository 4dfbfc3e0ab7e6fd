WITH $attempts,
good_attempts AS (FROM typed_attempts),
$landings,
starts AS (
    SELECT media_id, run_ts, elements, timezone('UTC', run_ts)::DATE AS run_day,
           min(run_ts) FILTER (elements IS NOT NULL) OVER (PARTITION BY media_id, run_day) AS landed
    FROM id_runs LEFT JOIN landings USING (media_id, run_ts)
)
SELECT media_id, run_day, count(*)::INTEGER AS tries,
       max(landed) AS snapshot_ts, max(elements) AS records_landed
FROM starts
WHERE landed IS NULL OR run_ts <= landed
GROUP BY ALL
