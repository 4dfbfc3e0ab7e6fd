WITH $records
SELECT DISTINCT visitor_id, active_at FROM keyed WHERE active_at IS NOT NULL
