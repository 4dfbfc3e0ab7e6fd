WITH $snapshot_files, $decoded,
figures AS (
    SELECT entity, day, file_path, count(*) AS records, sum(try_cast(play_count AS INTEGER)) AS plays
    FROM decoded
    GROUP BY ALL
)
SELECT if(entity = 'media', 'media_records', 'visitor_records') AS table_name, day,
       sum(records)::BIGINT AS row_count,
       coalesce(sum(plays), 0)::BIGINT AS play_sum,
       max(landed_at) AS last_landed_at
FROM figures JOIN raw_files USING (file_path)
GROUP BY ALL
