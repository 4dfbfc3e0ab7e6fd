WITH $attempts,
good_attempts AS (FROM typed_attempts),
$landings,
listed AS (
    SELECT media_id, run_ts, page,
           unnest(json_extract(document, '$[*]')) AS element, unnest(range(elements)) AS place
    FROM list_pages
)
SELECT media_id, run_ts,
       row_number() OVER (PARTITION BY media_id, run_ts ORDER BY page, place) AS position,
       page, element ->> 'visitor_key' AS visitor_key, element ->> 'last_active_at' AS last_active_at
FROM listed
