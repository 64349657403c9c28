SELECT year, sex, age, sum(number) AS deaths, count(*) AS rows
FROM mortality GROUP BY GROUPING SETS ((year, sex, age), (year, sex), (year, age), (year))
