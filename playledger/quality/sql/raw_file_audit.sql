WITH $snapshot_files
SELECT file_path,
       CASE WHEN snapshot_ts IS NULL THEN 'stray'
            WHEN NOT json_valid(f.body) THEN 'malformed'
            WHEN objects IS NULL THEN 'wrong_shape'
            ELSE 'ok' END AS status,
       len(objects) AS record_count,
       strlen(f.body) AS size_bytes,
       floor((epoch_us(f.landed_at) - epoch_us(snapshot_ts)) / 1e6)::BIGINT AS delay_seconds
FROM raw_files AS f LEFT JOIN snapshot_files USING (file_path)
