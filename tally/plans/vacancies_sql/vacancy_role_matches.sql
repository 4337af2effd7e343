-- Vacancy rows with every role their title matches.
WITH roles AS (
    SELECT 'developer' AS role, k FROM (VALUES ('ПРОГРАММИСТ'), ('DEVELOPER'), ('PROGRAMMER')) t(k)
    UNION ALL SELECT 'designer', k FROM (VALUES ('ДИЗАЙНЕР'), ('DESIGNER')) t(k)
    UNION ALL SELECT 'administrator', k FROM (VALUES ('АДМИНИСТРАТОР'), ('ADMINISTRATOR')) t(k)
),
numbered AS (SELECT row_number() OVER () AS rn, * FROM vacancies),
matches AS (
    SELECT DISTINCT v.rn, r.role
    FROM numbered v JOIN roles r ON contains(upper(v.name), r.k)
)
SELECT v.id, v.name, m.role, v.salary."from" AS salary_from, v.address.city AS city
FROM numbered v JOIN matches m ON v.rn = m.rn
