WITH a AS (SELECT n.country_name, m.year, m.age, sum(m.number) AS deaths
           FROM mortality m JOIN nuts n ON m.nuts = n.nuts_code WHERE m.year IS NOT NULL AND m.number IS NOT NULL
           GROUP BY n.country_name, m.year, m.age)
SELECT country_name, year, age, deaths,
       CASE WHEN sum(deaths) OVER (PARTITION BY country_name, year) <> 0
            THEN deaths / sum(deaths) OVER (PARTITION BY country_name, year) END AS share
FROM a
