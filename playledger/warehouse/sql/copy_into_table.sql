SELECT media_id, visitor_id, date::VARCHAR AS date, load_count, play_count, last_active_at,
       strftime(timezone('UTC', ingested_at), '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ingested_at
FROM staged_facts
WHERE greatest(length(media_id), length(last_active_at)) <= 50 AND coalesce(length(visitor_id), 0) <= 200
