-- Mean lower salary bound per role and city over the latest snapshot of each id.
WITH roles AS (
    SELECT 'developer' AS role, k FROM (VALUES ('ПРОГРАММИСТ'), ('DEVELOPER'), ('PROGRAMMER')) t(k)
    UNION ALL SELECT 'designer', k FROM (VALUES ('ДИЗАЙНЕР'), ('DESIGNER')) t(k)
    UNION ALL SELECT 'administrator', k FROM (VALUES ('АДМИНИСТРАТОР'), ('ADMINISTRATOR')) t(k)
),
ranked AS (
    SELECT id, published_at, name, salary."from" AS salary_from, salary.currency AS currency,
           address.city AS city, archived,
           count(*) OVER (PARTITION BY id) AS snapshots,
           row_number() OVER (PARTITION BY id ORDER BY published_at DESC NULLS LAST,
                              salary."from" DESC NULLS LAST, address.city DESC NULLS LAST,
                              name DESC NULLS LAST, salary.currency DESC NULLS LAST,
                              archived DESC NULLS LAST) AS rk
    FROM vacancies
),
current AS (
    SELECT id, published_at, name, salary_from, currency, city, archived,
           CAST(snapshots AS BIGINT) AS snapshots
    FROM ranked WHERE rk = 1
),
matches AS (
    SELECT DISTINCT c.id, r.role, c.city, c.salary_from
    FROM current c JOIN roles r ON contains(upper(c.name), r.k)
    WHERE c.salary_from IS NOT NULL AND c.city IS NOT NULL
)
SELECT role, city, avg(salary_from) AS avg_salary, CAST(count(*) AS BIGINT) AS vacancies
FROM matches
GROUP BY role, city
