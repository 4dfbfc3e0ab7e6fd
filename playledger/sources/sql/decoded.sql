-- The typed fields of each `object` in snapshot_objects.
number_texts AS (
    SELECT *, list_transform(
        object ->> ['load_count', 'play_count', 'visitors', 'play_rate', 'hours_watched', 'engagement'],
        lambda t: CASE WHEN regexp_full_match(t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN t END
    ) AS numbers
    FROM snapshot_objects
),
decoded AS (
    SELECT * EXCLUDE (numbers),
           try_cast(trunc(try_cast(numbers[1] AS DECIMAL(38, 18))) AS BIGINT) AS load_count,
           try_cast(trunc(try_cast(numbers[2] AS DECIMAL(38, 18))) AS BIGINT) AS play_count,
           try_cast(trunc(try_cast(numbers[3] AS DECIMAL(38, 18))) AS BIGINT) AS visitors,
           numbers[4]::DOUBLE AS play_rate,
           numbers[5]::DOUBLE AS hours_watched,
           numbers[6]::DOUBLE AS engagement,
           object ->> 'visitor_key' AS visitor_key,
           object ->> 'ip' AS ip,
           object ->> 'country' AS country,
           object ->> 'created_at' AS created_at,
           object ->> 'last_active_at' AS last_active_at,
           try_cast(regexp_extract(created_at, '^\d{4}-\d{2}-\d{2}') AS DATE) AS date
    FROM number_texts
)
