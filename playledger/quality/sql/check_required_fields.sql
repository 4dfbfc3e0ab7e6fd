WITH $snapshot_files,
required AS (
    SELECT *, unnest(['load_count', 'play_count', 'play_rate', 'hours_watched', 'engagement', 'visitors']) AS field
    FROM snapshot_files
    WHERE entity = 'media'
)
SELECT file_path, field, media_id, objects IS NOT NULL AS well_formed
FROM required
WHERE objects IS NULL OR NOT list_contains(json_keys(document), field)
