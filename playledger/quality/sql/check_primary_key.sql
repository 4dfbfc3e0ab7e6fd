SELECT table_name, key_value, if(key_value IS NULL, 'null_key', 'repeated_key') AS problem,
       count(*) AS row_count
FROM (
    SELECT 'dim_media' AS table_name, media_id AS key_value FROM staged_media
    UNION ALL
    SELECT 'dim_visitor', visitor_id FROM staged_visitors
)
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
