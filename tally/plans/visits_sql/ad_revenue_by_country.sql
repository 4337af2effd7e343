-- Visits, total and mean ad revenue per country over well-formed visit rows.
WITH split_lines AS (
    SELECT file, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM visit_log
),
judged AS (
    SELECT file, line, f,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END AS visit_date
    FROM split_lines
),
reasoned AS (
    SELECT *,
           CASE WHEN len(f) <> 9 THEN 'field_count'
                WHEN visit_date IS NULL THEN 'bad_date'
                WHEN NOT (regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          AND regexp_full_match(f[9], '[+-]?[0-9]+')
                          AND try_cast(f[9] AS INTEGER) IS NOT NULL) THEN 'bad_number'
           END AS reason
    FROM judged
)
SELECT f[6] AS country_code, CAST(count(*) AS BIGINT) AS visits,
       sum(CAST(f[4] AS DOUBLE)) AS ad_revenue, avg(CAST(f[4] AS DOUBLE)) AS avg_ad_revenue
FROM reasoned
WHERE reason IS NULL
GROUP BY 1
