WITH snapshots AS (
    SELECT 'media' AS entity, media_id, snapshot_ts, max(landed_at) AS landed
    FROM media_records GROUP BY ALL
    UNION ALL
    SELECT 'visitors', media_id, snapshot_ts, max(landed_at) FROM visitor_records GROUP BY ALL
),
days AS (
    SELECT entity, timezone('UTC', snapshot_ts)::DATE AS day,
           list_sort(list(epoch_us(landed) // 1000000 - epoch_us(snapshot_ts) // 1000000)) AS delays
    FROM snapshots
    GROUP BY ALL
)
SELECT entity, day,
       len(delays) AS snapshots,
       len(list_filter(delays, lambda delay: delay <= 3600)) AS within_hour,
       len(list_filter(delays, lambda delay: delay <= 86400)) AS within_day,
       delays[(50 * len(delays) + 99) // 100] AS p50_seconds,
       delays[(99 * len(delays) + 99) // 100] AS p99_seconds,
       delays[-1] AS max_seconds
FROM days
