WITH w AS (SELECT nuts, year, week, sum(number) AS deaths FROM mortality
           WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY nuts, year, week)
SELECT nuts, year, week, deaths,
       sum(deaths) OVER (PARTITION BY nuts ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS deaths_4w,
       CAST(count(*) OVER (PARTITION BY nuts ORDER BY year, week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW) AS INTEGER) AS weeks_used
FROM w
