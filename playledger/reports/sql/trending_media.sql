WITH $stats,
weeks AS (
    SELECT a.media_id, a.day, a.total - b.total AS plays
    FROM totals AS a JOIN totals AS b ON a.media_id = b.media_id AND b.day = a.day - 7
)
SELECT a.day, (row_number() OVER (PARTITION BY a.day ORDER BY a.plays DESC, a.media_id))::INTEGER AS place,
       a.media_id, a.plays AS week_plays, b.plays AS prior_plays,
       CASE WHEN b.plays > 0 THEN a.plays / b.plays END AS growth
FROM weeks AS a LEFT JOIN weeks AS b ON a.media_id = b.media_id AND b.day = a.day - 7
WHERE a.plays > 0
QUALIFY place <= 10
