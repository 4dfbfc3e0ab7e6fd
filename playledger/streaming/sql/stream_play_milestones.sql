WITH used AS (
    SELECT *, min(snapshot_ts) OVER (PARTITION BY media_id) AS first_ts
    FROM media_records WHERE play_count BETWEEN 0 AND 2147483647
)
SELECT media_id, milestone, min(snapshot_ts) AS reached_ts,
       arg_min(play_count, snapshot_ts) AS play_count, min(first_ts) < min(snapshot_ts) AS crossed
FROM (SELECT *, (10 ** unnest(range(2, 10)))::BIGINT AS milestone FROM used) AS reached
WHERE reached.play_count >= milestone
GROUP BY media_id, milestone
