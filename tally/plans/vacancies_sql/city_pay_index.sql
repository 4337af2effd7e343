-- Mean distance of each city's salaries from the market's mean for the same title, as a factor.
WITH ranked AS (
    SELECT salary."from" AS salary_from, salary.currency AS currency, address.city AS city, name,
           row_number() OVER (PARTITION BY id ORDER BY published_at DESC NULLS LAST,
                              salary."from" DESC NULLS LAST, address.city DESC NULLS LAST,
                              name DESC NULLS LAST, salary.currency DESC NULLS LAST) AS rk
    FROM vacancies
),
counting AS (
    SELECT city, ln(salary_from) AS pay,
           trim(regexp_replace(lower(name), '[\s\p{Z}\x{0B}\x{85}]+', ' ', 'g')) AS title
    FROM ranked
    WHERE rk = 1 AND salary_from > 0 AND currency = 'RUR' AND city IS NOT NULL AND name IS NOT NULL
),
placed AS (
    SELECT city, pay - avg(pay) OVER (PARTITION BY title) AS distance FROM counting
)
SELECT city, count(*) AS vacancies, exp(avg(distance)) AS pay_index
FROM placed
GROUP BY city
