WITH staged AS (
    SELECT 'dim_media' AS table_name, media_id AS key, ingested_at, play_count,
           length(media_id) / 50 AS fullness
    FROM staged_media
    UNION ALL
    SELECT 'dim_visitor', visitor_id, ingested_at, play_count,
           greatest(greatest(length(first_seen_at), length(last_active_at), length(browser_version)) / 50,
                    greatest(length(browser), length(platform)) / 100,
                    greatest(length(visitor_id), length(visitor_name), length(visitor_email)) / 200)
    FROM staged_visitors
    UNION ALL
    SELECT 'fact_engagement', (row_number() OVER ())::VARCHAR, ingested_at, play_count,
           greatest(length(media_id) / 50, length(last_active_at) / 50, length(visitor_id) / 200)
    FROM staged_facts
),
loaded AS (
    SELECT * FROM staged
    WHERE key IS NOT NULL AND fullness <= 1
    QUALIFY row_number() OVER (
        PARTITION BY table_name, key ORDER BY ingested_at DESC, play_count DESC NULLS LAST) = 1
)
SELECT table_name, count(key) AS row_count,
       (SELECT count(*) FROM staged WHERE staged.table_name = star.table_name) - count(key) AS rejected_count,
       coalesce(sum(play_count), 0)::BIGINT AS play_sum
FROM (VALUES ('dim_media'), ('dim_visitor'), ('fact_engagement')) AS star(table_name)
LEFT JOIN loaded USING (table_name)
GROUP BY table_name
