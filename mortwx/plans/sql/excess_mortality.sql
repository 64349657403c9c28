WITH w AS (SELECT nuts, year, week, sum(number) AS deaths FROM mortality
           WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY nuts, year, week HAVING sum(number) IS NOT NULL)
SELECT a.nuts, a.year, a.week, a.deaths, avg(b.deaths) AS baseline, a.deaths - avg(b.deaths) AS excess,
       CAST(count(b.deaths) AS INTEGER) AS prior_years
FROM w a LEFT JOIN w b ON b.nuts = a.nuts AND b.week = a.week AND b.year BETWEEN a.year - 5 AND a.year - 1
GROUP BY a.nuts, a.year, a.week, a.deaths
