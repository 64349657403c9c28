WITH c AS (SELECT n.country_name, m.year, m.week, sum(m.number) AS deaths
           FROM mortality m JOIN nuts n ON m.nuts = n.nuts_code WHERE m.year IS NOT NULL AND m.week IS NOT NULL
           GROUP BY n.country_name, m.year, m.week)
SELECT country_name, week, avg(deaths) AS avg_deaths, count(*) AS years FROM c WHERE deaths IS NOT NULL GROUP BY country_name, week
