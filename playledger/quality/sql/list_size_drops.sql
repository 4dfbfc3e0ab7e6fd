WITH sizes AS (
    SELECT media_id, snapshot_ts, count(DISTINCT record_id) AS record_count
    FROM visitor_records
    GROUP BY ALL
)
SELECT *,
       lag(snapshot_ts) OVER history AS previous_ts,
       lag(record_count) OVER history AS previous_count,
       record_count % 100 = 0 AS ends_on_full_page
FROM sizes
WINDOW history AS (PARTITION BY media_id ORDER BY snapshot_ts)
QUALIFY record_count * 10 <= previous_count * 9
