WITH per_key AS (
    SELECT media_id, snapshot_ts, count(*) AS n, visitor_key IS NOT NULL AND count(*) > 1 AS is_repeated,
           count(DISTINCT (load_count, play_count, last_active_at)) AS variants
    FROM (SELECT DISTINCT * FROM visitor_records)
    GROUP BY media_id, snapshot_ts, visitor_key
)
SELECT media_id, snapshot_ts, sum(n)::BIGINT AS record_count,
       count(*) FILTER (is_repeated) AS repeated_keys,
       count(*) FILTER (is_repeated AND variants > 1) AS conflicting_keys,
       (sum(n - 1) FILTER (is_repeated))::BIGINT AS surplus_records
FROM per_key
GROUP BY ALL
HAVING repeated_keys > 0
