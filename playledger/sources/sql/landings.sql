-- From good_attempts: the pages of the complete visitor lists, and the runs that got both payloads.
answers AS (
    SELECT * FROM good_attempts
    WHERE page >= 1
    QUALIFY row_number() OVER (PARTITION BY media_id, run_ts, endpoint, page ORDER BY attempt) = 1
),
ended_pages AS (
    SELECT *, json_array_length(document)::BIGINT AS elements,
           min(page) FILTER (json_array_length(document) < 100)
               OVER (PARTITION BY media_id, run_ts) AS last_page
    FROM answers
    WHERE endpoint = 'visitors'
),
list_pages AS (
    SELECT * FROM ended_pages
    WHERE page <= last_page
    QUALIFY count(*) OVER (PARTITION BY media_id, run_ts) = last_page
),
landings AS (
    SELECT media_id, run_ts, sum(elements)::BIGINT AS elements
    FROM list_pages
    SEMI JOIN (FROM answers WHERE endpoint = 'media' AND page = 1) USING (media_id, run_ts)
    SEMI JOIN ids USING (media_id)
    GROUP BY ALL
)
