WITH documents AS (
    SELECT file_path, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM raw_files
    WHERE starts_with(file_path, 'visitors/')
),
lists AS (
    SELECT file_path, json_extract(document, '$[*]') AS objects
    FROM documents
    WHERE json_type(document) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
),
spelled (source, unit, key, visitor_email) AS (
    SELECT 'raw_files', file_path, object ->> 'visitor_key', object ->> 'visitor_email'
    FROM (SELECT file_path, unnest(objects) AS object FROM lists)
    UNION ALL SELECT 'visitor_records', media_id, visitor_key, visitor_email FROM visitor_records
    UNION ALL SELECT 'staged_visitors', 'all', visitor_id, visitor_email FROM staged_visitors
    UNION ALL SELECT 'staged_facts', media_id, visitor_id, NULL FROM staged_facts
),
people AS (
    SELECT *, nullif(lower(trim(visitor_email, ' ')), '') IN (
        SELECT lower(trim(visitor_email, ' ')) FROM erasure_requests) AS has_requested_email
    FROM spelled
),
judged AS (
    SELECT *, (has_requested_email OR nullif(key, '') IN (
        SELECT visitor_key FROM erasure_requests
        UNION SELECT key FROM people WHERE has_requested_email)) IS TRUE AS is_erased
    FROM people
)
SELECT source, unit, count(*) FILTER (is_erased) AS erased_rows,
       count(*) FILTER (NOT is_erased) AS kept_rows,
       count(DISTINCT key) FILTER (NOT is_erased) AS kept_visitors
FROM judged GROUP BY ALL
UNION ALL
SELECT 'raw_files', file_path, len(objects), len(objects), len(objects)
FROM documents LEFT JOIN lists USING (file_path)
WHERE objects IS NULL OR len(objects) = 0
