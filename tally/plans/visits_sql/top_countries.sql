-- Ten country codes with most visit lines; ties broken by code.
WITH split_lines AS (
    SELECT file, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM visit_log
)
SELECT f[6] AS country_code, CAST(count(*) AS BIGINT) AS visits
FROM split_lines
WHERE len(f) >= 6
GROUP BY 1
ORDER BY visits DESC, country_code ASC
LIMIT 10
