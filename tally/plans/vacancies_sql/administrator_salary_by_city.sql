-- Mean lower salary bound of administrator vacancies per city.
SELECT address.city AS city, avg(salary."from") AS avg_salary
FROM vacancies
WHERE salary."from" IS NOT NULL AND address.city IS NOT NULL
  AND (contains(upper(name), 'АДМИНИСТРАТОР') OR contains(upper(name), 'ADMINISTRATOR'))
GROUP BY address.city
ORDER BY avg_salary DESC, city ASC
