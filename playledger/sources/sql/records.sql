-- The visitor records with their usual conversions.
records AS (
    SELECT *,
           visitor_key AS visitor_id,
           timezone('UTC', snapshot_ts)::DATE AS day,
           (snapshot_ts, record_id) AS recency,
           try_cast(load_count AS INTEGER) AS int_loads,
           try_cast(play_count AS INTEGER) AS int_plays,
           CASE WHEN int_loads >= 0 THEN load_count END AS plausible_loads,
           CASE WHEN int_plays >= 0 THEN play_count END AS plausible_plays,
           try_cast(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}') AS DATE) AS date,
           list_transform([created_at, last_active_at], lambda t: CASE
               WHEN regexp_full_match(t, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
               THEN try_cast(t AS TIMESTAMPTZ) END) AS instants,
           instants[1] AS created,
           instants[2] AS active_at
    FROM visitor_records
),
keyed AS (SELECT * FROM records WHERE visitor_id IS NOT NULL),
newest AS (
    SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY recency DESC) = 1
)
