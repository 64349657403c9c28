SELECT n.country_name, m.year, m.week, sum(m.number) AS deaths, count(DISTINCT m.nuts) AS regions
FROM mortality m LEFT JOIN nuts n ON m.nuts = n.nuts_code
WHERE m.year IS NOT NULL AND m.week IS NOT NULL GROUP BY n.country_name, m.year, m.week
