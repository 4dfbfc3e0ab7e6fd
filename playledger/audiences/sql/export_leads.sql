WITH $records,
used AS (SELECT *, lower(trim(visitor_email, ' ')) AS email FROM keyed WHERE visitor_id <> ''),
identified AS (SELECT email, min(snapshot_ts) AS identified_at FROM used GROUP BY email)
SELECT email,
       first(visitor_name ORDER BY recency DESC) AS visitor_name,
       first(country ORDER BY recency DESC) AS country,
       count(*) AS visitor_count,
       coalesce(sum(plausible_loads), 0)::BIGINT AS load_count,
       coalesce(sum(plausible_plays), 0)::BIGINT AS play_count,
       identified_at
FROM (FROM used QUALIFY row_number() OVER (PARTITION BY visitor_id ORDER BY recency DESC) = 1)
JOIN identified USING (email)
WHERE email <> ''
GROUP BY email, identified_at
