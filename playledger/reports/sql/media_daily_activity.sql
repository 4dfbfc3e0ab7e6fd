WITH $stats,
days AS (
    SELECT * FROM stats
    WHERE load_count BETWEEN 0 AND 2147483647 AND play_count BETWEEN 0 AND 2147483647
      AND isfinite(hours_watched)
    QUALIFY row_number() OVER (PARTITION BY media_id, day ORDER BY snapshot_ts DESC) = 1
)
SELECT media_id, day, (day - lag(day) OVER timeline)::INTEGER AS days_spanned,
       load_count - lag(load_count) OVER timeline AS loads,
       play_count - lag(play_count) OVER timeline AS plays,
       hours_watched - lag(hours_watched) OVER timeline AS hours,
       CASE WHEN plays > 0 THEN 60 * hours / plays END AS minutes_per_play
FROM days
WINDOW timeline AS (PARTITION BY media_id ORDER BY day)
QUALIFY days_spanned IS NOT NULL
