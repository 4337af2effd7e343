-- Exact distinct source IPs per country (the approximate job is checked against it).
WITH split_lines AS (
    SELECT file, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM visit_log
)
SELECT f[6] AS country_code, CAST(count(DISTINCT f[1]) AS DOUBLE) AS visitors_estimate
FROM split_lines
WHERE len(f) >= 6
GROUP BY 1
