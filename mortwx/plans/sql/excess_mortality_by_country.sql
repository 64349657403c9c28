WITH w AS (SELECT n.country_name, m.year, m.week, sum(m.number) AS deaths
           FROM mortality m LEFT JOIN nuts n ON m.nuts = n.nuts_code
           WHERE m.year IS NOT NULL AND m.week IS NOT NULL GROUP BY n.country_name, m.year, m.week
           HAVING sum(m.number) IS NOT NULL)
SELECT a.country_name, a.year, a.week, a.deaths, avg(b.deaths) AS baseline, a.deaths - avg(b.deaths) AS excess,
       CAST(count(b.deaths) AS INTEGER) AS prior_years,
       CASE WHEN avg(b.deaths) <> 0 THEN (a.deaths - avg(b.deaths)) / avg(b.deaths) END AS excess_share
FROM w a LEFT JOIN w b ON b.country_name IS NOT DISTINCT FROM a.country_name AND b.week = a.week
                      AND b.year BETWEEN a.year - 5 AND a.year - 1
GROUP BY a.country_name, a.year, a.week, a.deaths
