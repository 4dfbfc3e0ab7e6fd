WITH $records,
sources AS (
    SELECT 'staged' AS source, * FROM staged_visitors
    UNION ALL BY NAME
    SELECT 'fresh' AS source, *, created_at AS first_seen_at FROM records
    QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY recency DESC) = 1
),
judged AS (
    SELECT source,
           visitor_id IS NULL OR count(*) OVER (PARTITION BY source, visitor_id) > 1
           OR greatest(0, length(first_seen_at), length(last_active_at), length(browser_version)) > 50
           OR greatest(0, length(browser), length(platform)) > 100
           OR greatest(0, length(visitor_id), length(visitor_name), length(visitor_email)) > 200 AS is_bad
    FROM sources
),
counts AS (
    SELECT count(*) FILTER (source = 'staged' AND NOT is_bad) AS seed,
           count(*) FILTER (source = 'fresh') AS fresh,
           count(*) FILTER (source = 'fresh' AND is_bad) AS bad
    FROM judged
)
SELECT 1 AS batch_no, seed AS offered_rows, 0::BIGINT AS bad_rows, true AS accepted, seed AS table_rows
FROM counts
UNION ALL
SELECT 2, fresh, bad, bad = 0, if(bad = 0, fresh, seed) FROM counts
UNION ALL
SELECT 3, fresh - bad, 0, true, fresh - bad FROM counts
