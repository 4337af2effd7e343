-- Visits per calendar month, years pooled.
WITH split_lines AS (
    SELECT file, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM visit_log
),
dated AS (
    SELECT file, f[5] AS user_agent, len(f) AS n,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END AS visit_date
    FROM split_lines
    WHERE len(f) >= 3
)
SELECT upper(strftime(visit_date, '%B')) AS month, CAST(count(*) AS BIGINT) AS visits
FROM dated
WHERE visit_date IS NOT NULL
GROUP BY 1
