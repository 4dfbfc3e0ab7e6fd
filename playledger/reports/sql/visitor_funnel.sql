WITH $records
SELECT platform, count(*) AS visitor_count,
       count(*) FILTER (int_loads >= 1) AS loaded,
       count(*) FILTER (int_loads >= 1 AND int_plays >= 1) AS played,
       count(*) FILTER (int_loads >= 1 AND int_plays >= 2) AS replayed,
       count(*) FILTER (int_loads >= 1 AND int_plays >= 2 AND trim(visitor_email, ' ') <> '') AS identified,
       identified / visitor_count AS conversion
FROM newest
GROUP BY platform
