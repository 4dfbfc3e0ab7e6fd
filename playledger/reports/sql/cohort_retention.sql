WITH $records,
cohorts AS (
    SELECT visitor_id, date_trunc('week', timezone('UTC', min(created)))::DATE AS cohort_week
    FROM keyed WHERE created IS NOT NULL GROUP BY visitor_id
),
weeks AS (
    SELECT visitor_id, cohort_week, cohort_week AS week FROM cohorts
    UNION
    SELECT visitor_id, cohort_week, date_trunc('week', timezone('UTC', active_at))::DATE
    FROM cohorts JOIN keyed USING (visitor_id)
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_offset, cohort_size,
       count(*) AS active_visitors, count(*) / cohort_size AS retention
FROM weeks JOIN (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_week)
WHERE week >= cohort_week
GROUP BY cohort_week, week, cohort_size
