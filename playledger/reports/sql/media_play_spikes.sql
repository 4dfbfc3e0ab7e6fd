WITH $stats,
gains AS (
    SELECT a.media_id, a.day, a.total - b.total AS plays
    FROM totals AS a JOIN totals AS b ON a.media_id = b.media_id AND b.day = a.day - 1
)
SELECT a.media_id, a.day, a.plays, median(b.plays::DOUBLE) AS baseline, mad(b.plays::DOUBLE) AS spread,
       (a.plays - baseline) / greatest(spread, 1) AS score
FROM gains AS a JOIN gains AS b ON a.media_id = b.media_id AND b.day BETWEEN a.day - 14 AND a.day - 1
GROUP BY a.media_id, a.day, a.plays
HAVING count(*) >= 7 AND abs(score) > 6
