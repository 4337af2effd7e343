-- Visits, distinct visitors, ad revenue and mean duration per site.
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
),
visits AS (
    SELECT translate(regexp_extract(f[2], '(?s)^.*?://([^/?#]*)', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS site,
           f[1] AS visitor, CAST(f[4] AS DOUBLE) AS ad_revenue, CAST(f[9] AS INTEGER) AS duration
    FROM reasoned WHERE reason IS NULL
)
SELECT site, count(*) AS visits, count(DISTINCT visitor) AS visitors, sum(ad_revenue) AS ad_revenue,
       avg(duration) AS avg_duration
FROM visits WHERE site <> '' GROUP BY site
