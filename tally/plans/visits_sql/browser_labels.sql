-- Distinct agents with label and visit count.
WITH split_lines AS (
    SELECT file, line, string_split(regexp_replace(line, '\r$', ''), ',') AS f
    FROM visit_log
),
agents AS (
    SELECT f[5] AS user_agent, CAST(count(*) AS BIGINT) AS visits
    FROM split_lines WHERE len(f) >= 5 GROUP BY 1
)
SELECT user_agent, CASE
    WHEN regexp_matches(user_agent, 'Opera[ /]([0-9]+)') THEN 'OPERA' || regexp_extract(user_agent, 'Opera[ /]([0-9]+)', 1)
    WHEN regexp_matches(user_agent, 'MSIE ([0-9]+)') THEN 'IE' || regexp_extract(user_agent, 'MSIE ([0-9]+)', 1)
    WHEN contains(user_agent, 'Chrome/') THEN 'CHROME'
    WHEN regexp_matches(user_agent, 'Firefox/([0-9]+)') THEN 'FIREFOX' || regexp_extract(user_agent, 'Firefox/([0-9]+)', 1)
    WHEN regexp_matches(user_agent, '(?s)Mobile.*Safari') THEN 'MOBILE_SAFARI'
    WHEN contains(user_agent, 'Safari') THEN 'SAFARI'
    WHEN contains(user_agent, 'Mozilla') THEN 'MOZILLA'
    ELSE 'UNKNOWN' END AS browser, visits
FROM agents
