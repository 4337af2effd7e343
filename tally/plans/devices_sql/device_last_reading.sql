-- Latest reading per device by reading time, ties to the larger value, with first arrival.
WITH decoded AS (
    SELECT "partition", "offset", timezone('UTC', "timestamp") AS arrival, value AS raw, try(decode(value)) AS txt
    FROM device_messages
),
judged AS (
    SELECT *,
           CASE WHEN raw IS NULL THEN 'tombstone'
                WHEN txt IS NULL THEN 'invalid_utf8'
                WHEN NOT json_valid(txt) THEN 'not_object'
                WHEN json_type(txt) <> 'OBJECT' THEN 'not_object'
           END AS reason
    FROM decoded
),
readings AS (
    SELECT "partition", "offset", arrival,
           CASE WHEN json_type(txt, '$.timestamp') IN ('UBIGINT', 'BIGINT')
                THEN make_timestamp(CAST(json_extract(txt, '$.timestamp') AS BIGINT) * 1000) END AS reading_time,
           CASE WHEN json_type(txt, '$.device') = 'VARCHAR'
                THEN json_extract_string(txt, '$.device') END AS device,
           CASE WHEN json_type(txt, '$.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(txt, '$.value') AS DOUBLE) END AS value
    FROM judged
    WHERE reason IS NULL
),
copies AS (
    SELECT device, reading_time, value, min(arrival) AS arrival
    FROM readings
    WHERE reading_time IS NOT NULL AND device IS NOT NULL AND value IS NOT NULL
    GROUP BY device, reading_time, value
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY reading_time DESC, value DESC) AS rk
    FROM copies
)
SELECT device, reading_time, value, arrival
FROM ranked
WHERE rk = 1
