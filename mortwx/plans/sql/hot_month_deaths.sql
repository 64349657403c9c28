SELECT country_name, year, mean_maxt >= 20.0 AS hot, count(*) AS weeks, avg(totalmort) AS avg_deaths
FROM mart WHERE totalmort IS NOT NULL AND mean_maxt IS NOT NULL GROUP BY 1, 2, 3
