WITH $records,
cells AS (
    FROM (
        SELECT day, int_loads, int_plays, date, visitor_key, ip, country, created_at, last_active_at,
               load_count::VARCHAR AS load_count, play_count::VARCHAR AS play_count, browser,
               browser_version, platform, is_mobile::VARCHAR AS is_mobile, visitor_name, visitor_email
        FROM records
    ) UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (day, int_loads, int_plays, date))))
)
SELECT day, field, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(DISTINCT value) AS distinct_count,
       count(value) FILTER (field = 'load_count' AND int_loads IS NULL
                            OR field = 'play_count' AND int_plays IS NULL
                            OR field = 'created_at' AND date IS NULL) AS lost_count
FROM cells
GROUP BY day, field
