SELECT visitor_id,
       count(*) FILTER (NOT is_fact) AS dim_rows,
       count(*) FILTER (is_fact) AS fact_rows,
       count(DISTINCT media_id) FILTER (media_id IN (SELECT media_id FROM staged_media)) AS known_media,
       coalesce(sum(play_count), 0)::BIGINT AS play_sum
FROM (
    SELECT true AS is_fact, visitor_id, media_id, play_count FROM staged_facts
    UNION ALL
    SELECT false, visitor_id, NULL, NULL FROM staged_visitors
)
GROUP BY visitor_id
