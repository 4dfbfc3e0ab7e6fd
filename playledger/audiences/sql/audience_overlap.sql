WITH listed AS (
    SELECT *, count(*) OVER (PARTITION BY media_id) AS size
    FROM (SELECT DISTINCT media_id, visitor_key FROM visitor_records WHERE visitor_key <> '')
),
pairs AS (
    SELECT a.media_id, b.media_id AS other_media_id, count(*) AS shared,
           count(*) / (a.size + b.size - count(*)) AS jaccard
    FROM listed AS a JOIN listed AS b ON a.visitor_key = b.visitor_key AND a.media_id <> b.media_id
    GROUP BY a.media_id, b.media_id, a.size, b.size
)
SELECT media_id,
       (row_number() OVER (
            PARTITION BY media_id ORDER BY jaccard DESC, shared DESC, other_media_id))::INTEGER AS place,
       other_media_id, shared, jaccard
FROM pairs
QUALIFY place <= 5
