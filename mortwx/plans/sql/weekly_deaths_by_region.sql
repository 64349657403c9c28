SELECT nuts, year, week, sum(number) AS deaths, count(*) AS rows
FROM mortality WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY nuts, year, week
