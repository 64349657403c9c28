WITH y AS (SELECT n.country_name, m.year, sum(m.number) AS deaths
           FROM mortality m LEFT JOIN nuts n ON m.nuts = n.nuts_code WHERE m.year IS NOT NULL GROUP BY n.country_name, m.year)
SELECT a.country_name, a.year, a.deaths, p.deaths AS previous,
       CASE WHEN p.deaths <> 0 THEN a.deaths / p.deaths - 1 END AS change
FROM y a LEFT JOIN y p ON p.country_name IS NOT DISTINCT FROM a.country_name AND p.year = a.year - 1
