-- Latest snapshot per vacancy id; exact ties fall to the larger currency, then archived flag.
WITH ranked AS (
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
)
SELECT id, timezone('UTC', published_at) AS published_at, name, salary_from, currency, city, archived, snapshots
FROM current
