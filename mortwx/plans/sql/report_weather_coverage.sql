SELECT n.country_name, w.year, count(*) AS number_of_measurements
FROM weather w LEFT JOIN nuts n ON w.nuts = n.nuts_code GROUP BY n.country_name, w.year
