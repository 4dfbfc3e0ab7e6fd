-- Every tracked id in every run, and the attempts that answered with their endpoint's JSON type.
ids AS (SELECT DISTINCT media_id FROM media_list WHERE media_id <> ''),
id_runs AS (
    SELECT media_id, unnest((SELECT list(DISTINCT run_ts) FROM api_responses)) AS run_ts FROM ids
),
attempts AS (
    SELECT DISTINCT *, CASE WHEN status < 400 AND json_valid(body) THEN body::JSON END AS document
    FROM api_responses
    WHERE attempt BETWEEN 1 AND 3
),
typed_attempts AS (
    SELECT * FROM attempts WHERE json_type(document) = if(endpoint = 'media', 'OBJECT', 'ARRAY')
)
