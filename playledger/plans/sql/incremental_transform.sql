WITH $snapshot_files,
tracked AS (
    SELECT *, if(landed_at < TIMESTAMPTZ '2024-03-20 00:00:00+00', 1, 2) AS first_run
    FROM snapshot_files SEMI JOIN media_list USING (media_id)
),
seen AS (
    SELECT entity, media_id, visitor_key, unnest(range(first_run, 3)) AS run
    FROM (SELECT entity, media_id, first_run, unnest(objects) ->> 'visitor_key' AS visitor_key
          FROM tracked)
)
SELECT run_no,
       (SELECT count(*) FROM tracked WHERE first_run = run_no) AS parsed_snapshots,
       unnest(['dim_media', 'dim_visitor', 'fact_engagement']) AS table_name,
       unnest([
           (SELECT count(DISTINCT media_id) FROM seen WHERE run = run_no AND entity = 'media'),
           (SELECT count(DISTINCT [visitor_key]) FROM seen WHERE run = run_no AND entity = 'visitors'),
           (SELECT count(*) FROM seen WHERE run = run_no AND entity = 'visitors')
       ]) AS row_count
FROM (VALUES (1), (2)) AS runs(run_no)
