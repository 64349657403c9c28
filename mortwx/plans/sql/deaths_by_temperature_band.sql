SELECT country_name, CAST(floor(mean_avgt / 2) * 2 AS INTEGER) AS band, count(*) AS weeks, avg(totalmort) AS avg_deaths
FROM mart WHERE totalmort IS NOT NULL AND mean_avgt IS NOT NULL GROUP BY 1, 2
