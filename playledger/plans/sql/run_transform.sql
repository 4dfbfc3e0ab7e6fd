WITH $snapshot_files,
tracked AS (
    SELECT entity, media_id, object ->> 'visitor_key' AS visitor_key
    FROM snapshot_objects SEMI JOIN media_list USING (media_id)
)
SELECT 'dim_media' AS table_name, count(DISTINCT media_id) AS row_count
FROM tracked WHERE entity = 'media'
UNION ALL
SELECT 'dim_visitor', count(*) FROM (SELECT DISTINCT visitor_key FROM tracked WHERE entity = 'visitors')
UNION ALL
SELECT 'fact_engagement', count(*) FROM tracked WHERE entity = 'visitors'
