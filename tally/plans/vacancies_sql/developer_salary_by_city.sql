-- Mean lower salary bound of developer vacancies per city.
SELECT address.city AS city, avg(salary."from") AS avg_salary
FROM vacancies
WHERE salary."from" IS NOT NULL AND address.city IS NOT NULL
  AND (contains(upper(name), 'ПРОГРАММИСТ') OR contains(upper(name), 'DEVELOPER') OR contains(upper(name), 'PROGRAMMER'))
GROUP BY address.city
ORDER BY avg_salary DESC, city ASC
