-- Leaves out record, whose spelling is open.
WITH $snapshot_files
SELECT file_path, position::INTEGER AS position,
       len(json_keys(object))::INTEGER AS field_count,
       len(list_filter(json_type(object, '$.*'), lambda kind: kind = 'NULL'))::INTEGER AS null_count
FROM snapshot_objects
