-- Periods of equal lower salary bounds per vacancy.
WITH snapshots AS (
    SELECT id, published_at, max(salary."from") AS salary_from FROM vacancies GROUP BY 1, 2
),
marked AS (
    SELECT *, row_number() OVER w = 1 OR salary_from IS DISTINCT FROM lag(salary_from) OVER w AS starts
    FROM snapshots WINDOW w AS (PARTITION BY id ORDER BY published_at)
)
SELECT id, salary_from, timezone('UTC', published_at) AS valid_from,
       timezone('UTC', lead(published_at) OVER (PARTITION BY id ORDER BY published_at)) AS valid_to
FROM marked WHERE starts
