SELECT m.media_id, max(m.play_count) AS play_count,
       count(DISTINCT f.visitor_id) AS audience,
       count(DISTINCT v.visitor_id) AS profiled,
       count(DISTINCT v.visitor_id) FILTER (v.is_mobile) AS mobile,
       count(DISTINCT v.visitor_id) FILTER (trim(v.visitor_email, ' ') <> '') AS identified,
       count(DISTINCT nullif(lower(trim(v.country, ' ')), '')) AS countries
FROM staged_media AS m
LEFT JOIN staged_facts AS f ON m.media_id = f.media_id
LEFT JOIN staged_visitors AS v ON f.visitor_id = v.visitor_id
GROUP BY m.media_id
