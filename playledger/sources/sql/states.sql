-- What each state document says about the last run.
state_texts AS (
    SELECT media_id,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN json_type(document, '$.last_run') = 'VARCHAR'
                THEN document ->> 'last_run' END AS last_run_text
    FROM run_state
),
states AS (
    SELECT media_id, last_run_text,
           CASE WHEN regexp_full_match(
                    last_run_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(last_run_text AS TIMESTAMPTZ) END AS last_run
    FROM state_texts
)
