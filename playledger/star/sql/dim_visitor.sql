WITH $snapshot_files,
$decoded
SELECT visitor_key AS visitor_id, ip AS ip_address, country, created_at AS first_seen_at
FROM decoded SEMI JOIN media_list USING (media_id)
WHERE entity = 'visitors'
QUALIFY row_number() OVER (
    PARTITION BY visitor_key
    ORDER BY snapshot_ts DESC, media_id, ip NULLS LAST, country NULLS LAST, created_at NULLS LAST) = 1
