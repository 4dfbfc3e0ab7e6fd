WITH $states
SELECT ids.media_id, states.media_id IS NOT NULL AS has_state, last_run_text, last_run
FROM (SELECT DISTINCT media_id FROM media_list WHERE media_id <> '') AS ids
LEFT JOIN states ON ids.media_id = states.media_id
