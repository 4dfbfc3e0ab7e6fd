WITH $snapshot_files,
$decoded,
facts AS (
    SELECT 'staged' AS source, media_id, visitor_id, play_count, load_count FROM staged_facts
    UNION ALL
    SELECT 'decoded', media_id, visitor_key, play_count, load_count FROM visitor_records
    UNION ALL
    SELECT 'raw', media_id, visitor_key, play_count, load_count FROM decoded WHERE entity = 'visitors'
)
SELECT source, media_id, count(*) AS row_count, count(DISTINCT visitor_id) AS visitor_count,
       coalesce(sum(try_cast(play_count AS INTEGER)), 0)::BIGINT AS play_sum,
       coalesce(sum(try_cast(load_count AS INTEGER)), 0)::BIGINT AS load_sum
FROM facts
GROUP BY ALL
