WITH $stats
SELECT media_id, measure, snapshot_ts, current_value,
       lag(snapshot_ts) OVER timeline AS previous_ts, lag(current_value) OVER timeline AS previous_value
FROM stats UNPIVOT (current_value FOR measure IN (load_count, play_count, visitors))
WINDOW timeline AS (PARTITION BY media_id, measure ORDER BY snapshot_ts)
QUALIFY current_value < previous_value
