WITH landed AS (
    SELECT 'media' AS entity, media_id, snapshot_ts, play_count,
           6 - list_count([load_count, play_count, visitors])
             - len(list_filter([play_rate, hours_watched, engagement], lambda x: isfinite(x))) AS nulls
    FROM (SELECT DISTINCT * FROM media_records)
    UNION ALL
    SELECT 'visitors', media_id, snapshot_ts, play_count,
           13 - list_count([visitor_key, ip, country, created_at, last_active_at, browser,
                            browser_version, platform, visitor_name, visitor_email,
                            load_count::VARCHAR, play_count::VARCHAR, is_mobile::VARCHAR])
    FROM (SELECT DISTINCT * FROM visitor_records)
)
SELECT concat(entity, '/', media_id, '/',
              strftime(timezone('UTC', snapshot_ts), '%Y%m%d_%H%M%S.json')) AS snapshot_name,
       count(*) AS record_count, sum(nulls)::BIGINT AS null_fields, max(play_count) AS max_play_count
FROM landed
GROUP BY ALL
