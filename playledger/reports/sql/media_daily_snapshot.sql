WITH $stats,
calendar AS (
    SELECT media_id, min(day) + unnest(range((SELECT max(day) FROM stats) - min(day) + 1))::INTEGER AS day
    FROM stats GROUP BY media_id
)
SELECT c.media_id, c.day, snapshot_ts AS source_ts, (c.day - s.day)::INTEGER AS age_days,
       try_cast(play_count AS INTEGER) AS play_count, try_cast(load_count AS INTEGER) AS load_count,
       try_cast(visitors AS INTEGER) AS visitor_count,
       CASE WHEN isfinite(hours_watched) THEN hours_watched END AS total_watch_time
FROM calendar AS c JOIN stats AS s ON c.media_id = s.media_id AND s.day <= c.day
QUALIFY row_number() OVER (PARTITION BY c.media_id, c.day ORDER BY snapshot_ts DESC) = 1
