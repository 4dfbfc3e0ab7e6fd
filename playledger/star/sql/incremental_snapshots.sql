WITH arrivals AS (
    SELECT DISTINCT record_id, media_id, snapshot_ts,
           CASE WHEN landed_at < TIMESTAMPTZ '2024-03-01 00:00:00+00' THEN 1
                WHEN landed_at < TIMESTAMPTZ '2024-03-08 00:00:00+00' THEN 2
                ELSE 3 END AS first_run
    FROM visitor_records
),
visible AS (SELECT *, unnest(range(first_run, 4))::INTEGER AS run_no FROM arrivals),
marked AS (
    SELECT *, max(snapshot_ts) FILTER (first_run < run_no) OVER (PARTITION BY media_id, run_no) AS old_mark
    FROM visible
)
SELECT run_no, media_id,
       count(*) FILTER (old_mark IS NULL OR snapshot_ts > old_mark) AS appended_rows,
       count(*) FILTER (first_run = run_no AND snapshot_ts <= old_mark) AS late_rows,
       max(snapshot_ts) AS mark
FROM marked
GROUP BY ALL
