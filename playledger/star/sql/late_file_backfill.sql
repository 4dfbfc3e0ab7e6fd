WITH $records
SELECT day AS snapshot_day,
       count(*) FILTER (landed_at < TIMESTAMPTZ '2024-03-11 00:00:00+00') AS rows_before,
       count(*) AS rows_after,
       coalesce(sum(int_plays), 0)::BIGINT AS play_sum,
       CASE WHEN rows_before = 0 THEN 'new'
            WHEN rows_after > rows_before THEN 'backfilled'
            ELSE 'untouched' END AS status
FROM (SELECT DISTINCT record_id, day, landed_at, int_plays FROM records)
GROUP BY day
