WITH $snapshot_files, $states,
whole_days AS (
    SELECT media_id, day, max(snapshot_ts) AS last_stamp
    FROM snapshot_files
    GROUP BY ALL
    HAVING count_if(entity = 'media') = count_if(entity = 'visitors')
),
landings AS (SELECT media_id, max(last_stamp) AS landed FROM whole_days GROUP BY ALL)
SELECT media_id,
       greatest(states.last_run, landed) AS last_run,
       CASE WHEN states.last_run IS NULL THEN 'restored'
            WHEN states.last_run < landed THEN 'advanced'
            ELSE 'kept' END AS action
FROM states FULL JOIN landings USING (media_id)
WHERE coalesce(states.last_run, landed) IS NOT NULL
