WITH $attempts,
good_attempts AS (FROM typed_attempts),
$landings
SELECT media_id,
       count(run_ts)::INTEGER AS runs_landed,
       ((SELECT count(DISTINCT run_ts) FROM api_responses) - count(run_ts))::INTEGER AS runs_failed,
       coalesce(sum(elements), 0)::BIGINT AS records_landed,
       max(run_ts) AS last_run
FROM ids LEFT JOIN landings USING (media_id)
GROUP BY media_id
