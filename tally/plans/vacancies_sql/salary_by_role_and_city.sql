-- Mean lower salary bound and row count per role and city.
WITH roles AS (
    SELECT 'developer' AS role, k FROM (VALUES ('ПРОГРАММИСТ'), ('DEVELOPER'), ('PROGRAMMER')) t(k)
    UNION ALL SELECT 'designer', k FROM (VALUES ('ДИЗАЙНЕР'), ('DESIGNER')) t(k)
    UNION ALL SELECT 'administrator', k FROM (VALUES ('АДМИНИСТРАТОР'), ('ADMINISTRATOR')) t(k)
),
numbered AS (
    SELECT row_number() OVER () AS rn, name, salary."from" AS salary_from, address.city AS city
    FROM vacancies
    WHERE salary."from" IS NOT NULL AND address.city IS NOT NULL
),
matches AS (
    SELECT DISTINCT v.rn, r.role, v.city, v.salary_from
    FROM numbered v JOIN roles r ON contains(upper(v.name), r.k)
)
SELECT role, city, avg(salary_from) AS avg_salary, CAST(count(*) AS BIGINT) AS vacancies
FROM matches
GROUP BY role, city
