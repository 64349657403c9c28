WITH m AS (SELECT * FROM mortality WHERE nuts IN (SELECT nuts_code FROM nuts))
SELECT year, 5 AS level, nuts AS code, sum(number) AS deaths, count(*) AS rows FROM m GROUP BY year, nuts
UNION ALL SELECT year, 4, substr(nuts, 1, 4), sum(number), count(*) FROM m GROUP BY year, substr(nuts, 1, 4)
UNION ALL SELECT year, 3, substr(nuts, 1, 3), sum(number), count(*) FROM m GROUP BY year, substr(nuts, 1, 3)
UNION ALL SELECT year, 2, substr(nuts, 1, 2), sum(number), count(*) FROM m GROUP BY year, substr(nuts, 1, 2)
UNION ALL SELECT year, 0, '', sum(number), count(*) FROM m GROUP BY year
