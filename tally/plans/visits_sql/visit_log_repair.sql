-- Visits of lines with commas in the user agent: four fields before it, four behind it.
WITH split_lines AS (
    SELECT file, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM visit_log
),
typed AS (
    SELECT file, f,
           CASE WHEN regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE) END AS visit_date
    FROM split_lines
    WHERE len(f) > 9
)
SELECT file, f[1] AS source_ip, f[2] AS dest_url, visit_date, CAST(f[4] AS DOUBLE) AS ad_revenue,
       array_to_string(f[5:len(f) - 4], ',') AS user_agent, f[len(f) - 3] AS country_code,
       f[len(f) - 2] AS language_code, f[len(f) - 1] AS search_word, CAST(f[len(f)] AS INTEGER) AS duration
FROM typed
WHERE visit_date IS NOT NULL
  AND regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[len(f)], '[+-]?[0-9]+') AND try_cast(f[len(f)] AS INTEGER) IS NOT NULL
