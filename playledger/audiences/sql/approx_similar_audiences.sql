WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY media_id) AS size
    FROM (SELECT DISTINCT media_id, visitor_key FROM visitor_records WHERE visitor_key <> '')
)
SELECT a.media_id AS media_a, b.media_id AS media_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM listed AS a JOIN listed AS b ON a.visitor_key = b.visitor_key AND a.media_id < b.media_id
GROUP BY a.media_id, b.media_id, a.size, b.size
HAVING similarity >= 0.8
