WITH $records,
snapshots AS (
    SELECT *, lead(snapshot_ts) OVER (PARTITION BY media_id ORDER BY snapshot_ts) AS next_ts
    FROM (SELECT DISTINCT media_id, snapshot_ts FROM records)
),
later AS (
    SELECT media_id, snapshot_ts, visitor_id,
           arg_max(struct_pack(load_count, play_count, last_active_at), record_id) AS now
    FROM keyed GROUP BY ALL
),
earlier AS (
    SELECT media_id, next_ts AS snapshot_ts, visitor_id, now AS was
    FROM later JOIN snapshots USING (media_id, snapshot_ts)
    WHERE next_ts IS NOT NULL
)
SELECT media_id, snapshot_ts, visitor_id,
       CASE WHEN was IS NULL THEN 'added' WHEN now IS NULL THEN 'removed' ELSE 'changed' END AS change,
       now.load_count, now.play_count, now.last_active_at
FROM later FULL JOIN earlier USING (media_id, snapshot_ts, visitor_id)
WHERE now IS DISTINCT FROM was
