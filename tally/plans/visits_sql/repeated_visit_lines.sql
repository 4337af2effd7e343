-- Whole lines occurring more than once.
SELECT line, CAST(count(*) AS BIGINT) AS copies
FROM visit_log
GROUP BY line
HAVING count(*) > 1
