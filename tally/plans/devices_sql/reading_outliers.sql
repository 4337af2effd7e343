-- Readings more than three interquartile ranges outside their device's quartiles.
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
usable AS (
    SELECT * FROM readings WHERE device IS NOT NULL AND value IS NOT NULL
),
placed AS (
    SELECT device, value, row_number() OVER (PARTITION BY device ORDER BY value) AS place,
           count(*) OVER (PARTITION BY device) AS n
    FROM usable
),
quartiles AS (
    SELECT device, max(value) FILTER (WHERE place = (n + 3) // 4) AS q1,
           max(value) FILTER (WHERE place = (3 * n + 3) // 4) AS q3
    FROM placed GROUP BY device
)
SELECT "partition", "offset", arrival, device, value, q1, q3
FROM usable JOIN quartiles USING (device)
WHERE value < q1 - 3 * (q3 - q1) - 1e-9 OR value > q3 + 3 * (q3 - q1) + 1e-9
