WITH $records,
windowed AS (
    SELECT *, to_timestamp((floor(epoch(snapshot_ts) / 21600) - unnest(range(4))) * 21600) AS window_start
    FROM records
)
SELECT window_start, count(*) AS row_count,
       count(*) FILTER (landed_at > snapshot_ts + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (visitor_key IS NULL) AS null_keys,
       count(*) FILTER (plausible_loads IS NULL OR plausible_plays IS NULL) AS bad_counters,
       max(landed_at) AS last_landed_at
FROM windowed
GROUP BY window_start
