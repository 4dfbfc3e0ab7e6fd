SELECT 'dim_media' AS dimension, 'orphan' AS problem, media_id AS key_value, count(*) AS row_count
FROM staged_facts ANTI JOIN staged_media USING (media_id) GROUP BY media_id
UNION ALL
SELECT 'dim_media', 'unused', media_id, count(*)
FROM staged_media ANTI JOIN staged_facts USING (media_id) GROUP BY media_id
UNION ALL
SELECT 'dim_visitor', 'orphan', visitor_id, count(*)
FROM staged_facts ANTI JOIN staged_visitors USING (visitor_id) GROUP BY visitor_id
UNION ALL
SELECT 'dim_visitor', 'unused', visitor_id, count(*)
FROM staged_visitors ANTI JOIN staged_facts USING (visitor_id) GROUP BY visitor_id
