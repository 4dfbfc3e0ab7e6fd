WITH $records,
snapshots AS (
    SELECT *, row_number() OVER history AS number, lead(snapshot_ts) OVER history AS next_ts
    FROM (SELECT DISTINCT media_id, snapshot_ts FROM records)
    WINDOW history AS (PARTITION BY media_id ORDER BY snapshot_ts)
),
listed AS (
    SELECT * FROM keyed JOIN snapshots USING (media_id, snapshot_ts)
    QUALIFY row_number() OVER (PARTITION BY media_id, number, visitor_id ORDER BY record_id DESC) = 1
),
streaks AS (
    SELECT *, number - row_number() OVER (
        PARTITION BY media_id, visitor_id, load_count, play_count, last_active_at ORDER BY number
    ) AS streak
    FROM listed
)
SELECT media_id, visitor_id,
       min(snapshot_ts) AS valid_from,
       arg_max_null(next_ts, number) AS valid_to,
       load_count, play_count, last_active_at
FROM streaks
GROUP BY media_id, visitor_id, load_count, play_count, last_active_at, streak
