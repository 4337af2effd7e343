-- Visits per browser and calendar month, years pooled.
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
SELECT CASE
    WHEN regexp_matches(user_agent, 'Opera[ /]([0-9]+)') THEN 'OPERA' || regexp_extract(user_agent, 'Opera[ /]([0-9]+)', 1)
    WHEN regexp_matches(user_agent, 'MSIE ([0-9]+)') THEN 'IE' || regexp_extract(user_agent, 'MSIE ([0-9]+)', 1)
    WHEN contains(user_agent, 'Chrome/') THEN 'CHROME'
    WHEN regexp_matches(user_agent, 'Firefox/([0-9]+)') THEN 'FIREFOX' || regexp_extract(user_agent, 'Firefox/([0-9]+)', 1)
    WHEN regexp_matches(user_agent, '(?s)Mobile.*Safari') THEN 'MOBILE_SAFARI'
    WHEN contains(user_agent, 'Safari') THEN 'SAFARI'
    WHEN contains(user_agent, 'Mozilla') THEN 'MOZILLA'
    ELSE 'UNKNOWN' END AS browser,
  upper(strftime(visit_date, '%B')) AS date, CAST(count(*) AS BIGINT) AS number
FROM dated
WHERE n >= 5 AND visit_date IS NOT NULL
GROUP BY 1, 2
