WITH videos AS (
    SELECT media_id, arg_max(hours_watched, snapshot_ts) AS hours
    FROM media_records
    WHERE isfinite(hours_watched) AND hours_watched >= 0
    GROUP BY media_id
)
SELECT media_id, hours AS total_watch_time, rank() OVER (ORDER BY hours DESC) AS place,
       hours / nullif(sum(hours) OVER (), 0) AS share,
       sum(hours) OVER (ORDER BY hours DESC) / nullif(sum(hours) OVER (), 0) AS cumulative_share
FROM videos
