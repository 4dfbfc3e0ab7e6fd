WITH $records,
sightings AS (
    SELECT *, (country, browser, browser_version, platform, visitor_email) AS profile
    FROM keyed
    QUALIFY row_number() OVER (PARTITION BY visitor_id, snapshot_ts ORDER BY record_id DESC) = 1
),
starts AS (
    SELECT * FROM sightings
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY visitor_id ORDER BY snapshot_ts)
)
SELECT visitor_id, (row_number() OVER timeline)::INTEGER AS version,
       country, browser, browser_version, platform, visitor_email,
       snapshot_ts AS valid_from, lead(snapshot_ts) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY visitor_id ORDER BY snapshot_ts)
