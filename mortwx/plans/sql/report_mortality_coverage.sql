SELECT n.country_name, min(m.year) AS earliest_year, max(m.year) AS last_year, count(*) AS number_of_measurements
FROM mortality m LEFT JOIN nuts n ON m.nuts = n.nuts_code GROUP BY n.country_name
