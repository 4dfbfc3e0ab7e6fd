WITH $stats,
spans AS (
    SELECT media_id, min(day) AS first_day, (SELECT max(day) FROM stats) AS last_day
    FROM stats GROUP BY media_id
),
expected AS (
    SELECT media_id, last_day, first_day + unnest(range(last_day - first_day + 1))::INTEGER AS day
    FROM spans
),
missing AS (
    SELECT *, day - (row_number() OVER (PARTITION BY media_id ORDER BY day))::INTEGER AS stretch
    FROM expected ANTI JOIN stats USING (media_id, day)
)
SELECT media_id, min(day) AS gap_start, max(day) AS gap_end, count(*)::INTEGER AS missing_days,
       max(day) = max(last_day) AS ongoing
FROM missing
GROUP BY media_id, stretch
