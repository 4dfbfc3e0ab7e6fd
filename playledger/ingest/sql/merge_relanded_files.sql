WITH old AS (WITH $snapshot_files FROM snapshot_files),
new AS (WITH raw_files AS (FROM relanded_files), $snapshot_files FROM snapshot_files)
SELECT file_path,
       CASE WHEN again.body = first.body THEN 'unchanged'
            WHEN new.objects IS NULL THEN 'unreadable'
            WHEN first.body IS NULL THEN 'fills_gap'
            WHEN old.objects IS NULL THEN 'repairs'
            WHEN len(new.objects) < len(old.objects) THEN 'shorter'
            ELSE 'replaces' END AS action,
       len(old.objects) AS old_records,
       len(new.objects) AS new_records
FROM relanded_files AS again
LEFT JOIN raw_files AS first USING (file_path)
LEFT JOIN old USING (file_path)
LEFT JOIN new USING (file_path)
