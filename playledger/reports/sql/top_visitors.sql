WITH $records
SELECT visitor_id, browser, platform, int_plays AS play_count
FROM newest
ORDER BY int_plays DESC NULLS LAST, visitor_id
LIMIT 5
