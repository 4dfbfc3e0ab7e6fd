WITH $records
SELECT grouping(country, browser, platform, is_mobile)::INTEGER AS level,
       country, browser, platform, is_mobile, count(*) AS visitor_count,
       coalesce(sum(plausible_loads), 0)::BIGINT AS loads,
       coalesce(sum(plausible_plays), 0)::BIGINT AS plays,
       count(*) FILTER (plausible_plays > 0) AS players
FROM newest
GROUP BY CUBE (country, browser, platform, is_mobile)
HAVING count(*) > 0
