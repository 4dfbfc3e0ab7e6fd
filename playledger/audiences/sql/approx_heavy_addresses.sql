SELECT ip, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM visitor_records
WHERE ip <> ''
GROUP BY ip
QUALIFY row_estimate * 200 >= total_rows
