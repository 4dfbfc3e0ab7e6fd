WITH $snapshot_files,
fields AS (
    SELECT entity, day, unnest(json_keys(object)) AS field, unnest(json_type(object, '$.*')) AS kind
    FROM snapshot_objects
),
counts AS (
    SELECT entity, day, field,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN kind = 'VARCHAR' THEN 'string'
                ELSE lower(kind) END AS json_type,
           count(*) AS record_count
    FROM fields GROUP BY ALL
),
days AS (
    SELECT entity, day, count(*) AS day_records, min(day) OVER (PARTITION BY entity) AS first_day
    FROM snapshot_objects GROUP BY entity, day
)
SELECT entity, day, field, json_type, record_count, record_count / day_records AS share,
       day > first_day AND day = min(day) OVER (PARTITION BY entity, field, json_type) AS is_new
FROM counts JOIN days USING (entity, day)
