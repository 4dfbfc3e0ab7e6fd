WITH $records,
per_visitor AS (
    SELECT media_id, count(*) AS n, sum(int_plays) AS plays,
           arg_max(coalesce(int_plays, 0), recency) AS newest_plays
    FROM keyed
    GROUP BY GROUPING SETS ((media_id, visitor_id), (visitor_id))
    UNION ALL
    SELECT NULL, 0, 0, NULL
)
SELECT if(media_id IS NULL, 'all', 'media') AS scope, media_id, sum(n)::BIGINT AS fact_rows,
       coalesce(sum(plays), 0)::BIGINT AS fact_plays, count(newest_plays) AS visitor_count,
       coalesce(sum(newest_plays), 0)::BIGINT AS current_plays,
       fact_plays / nullif(current_plays, 0) AS overcount
FROM per_visitor
GROUP BY media_id
