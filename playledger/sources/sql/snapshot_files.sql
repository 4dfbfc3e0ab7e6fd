-- The raw files that carry a snapshot's name. `objects` is null unless the body has the right shape.
named_files AS (
    SELECT file_path, landed_at, body,
           split_part(file_path, '/', 1) AS entity,
           split_part(file_path, '/', 2) AS media_id,
           try_strptime(split_part(file_path, '/', 3), '%Y%m%d_%H%M%S.json') AS stamp,
           CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM raw_files
    WHERE regexp_full_match(file_path, '(media|visitors)/[^/]+/[0-9]{8}_[0-9]{6}\.json')
),
snapshot_files AS (
    SELECT *, timezone('UTC', stamp) AS snapshot_ts, stamp::DATE AS day,
           CASE WHEN entity = 'media' AND json_type(document) = 'OBJECT' THEN [document]
                WHEN entity = 'visitors' AND json_type(document) = 'ARRAY'
                     AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
                THEN json_extract(document, '$[*]') END AS objects
    FROM named_files
    WHERE stamp IS NOT NULL
),
snapshot_objects AS (
    SELECT file_path, entity, media_id, snapshot_ts, day,
           unnest(objects) AS object, generate_subscripts(objects, 1) AS position
    FROM snapshot_files
)
