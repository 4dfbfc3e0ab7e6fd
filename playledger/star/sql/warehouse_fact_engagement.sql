-- Leaves out ingested_at, the time of the run.
WITH $records
SELECT media_id, visitor_id, date::VARCHAR AS date,
       int_loads AS load_count, int_plays AS play_count, last_active_at
FROM records
