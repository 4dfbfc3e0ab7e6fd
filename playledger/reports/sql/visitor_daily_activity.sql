WITH $records,
days AS (
    SELECT * FROM keyed
    WHERE plausible_loads IS NOT NULL AND plausible_plays IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY visitor_id, day ORDER BY recency DESC) = 1
),
steps AS (
    SELECT *, day - lag(day) OVER timeline AS span,
           load_count - lag(load_count) OVER timeline AS load_change,
           play_count - lag(play_count) OVER timeline AS play_change,
           load_change < 0 OR play_change < 0 AS was_reset
    FROM days
    WINDOW timeline AS (PARTITION BY visitor_id ORDER BY day)
)
SELECT visitor_id, day, span::INTEGER AS days_spanned,
       if(was_reset, load_count, load_change) AS loads, if(was_reset, play_count, play_change) AS plays,
       was_reset
FROM steps
WHERE load_change <> 0 OR play_change <> 0
