WITH $records,
arrivals AS (SELECT visitor_id, min(date) AS day FROM keyed WHERE date IS NOT NULL GROUP BY visitor_id),
calendar AS (SELECT min(day) + unnest(range(max(day) - min(day) + 1))::INTEGER AS day FROM arrivals)
SELECT day, count(visitor_id) AS new_visitors,
       (sum(count(visitor_id)) OVER (ORDER BY day ROWS 6 PRECEDING))::BIGINT AS new_7d,
       (sum(count(visitor_id)) OVER (ORDER BY day))::BIGINT AS total_visitors
FROM calendar LEFT JOIN arrivals USING (day)
GROUP BY day
