WITH $records,
weekly AS (
    SELECT date_trunc('week', day)::DATE AS week, browser, split_part(browser_version, '.', 1) AS head
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY visitor_id, week ORDER BY recency DESC) = 1
),
versions AS (
    SELECT week, browser, CASE WHEN regexp_full_match(head, '[0-9]{1,9}') THEN head::INTEGER END AS major,
           count(*) AS visitor_count
    FROM weekly WHERE browser IS NOT NULL GROUP BY ALL
)
SELECT *, visitor_count / sum(visitor_count) OVER everyone AS share,
       CASE WHEN major IS NOT NULL
            THEN sum(visitor_count) OVER (everyone ORDER BY major DESC NULLS LAST)
                 / sum(visitor_count) OVER everyone END AS share_at_least
FROM versions
WINDOW everyone AS (PARTITION BY week, browser)
