WITH l AS (SELECT m.*, f.landed_at FROM mortality_files m JOIN landed_files f ON f.file_id = m.file_id WHERE m.year IS NOT NULL AND m.week IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY nuts, sex, age, year, week ORDER BY landed_at DESC, file_id DESC, number DESC NULLS LAST) AS rn FROM l),
s AS (SELECT nuts, year, week, sum(number) AS deaths FROM k WHERE rn = 1 GROUP BY nuts, year, week),
r AS (SELECT n.country_name, s.nuts, s.year, s.deaths, CAST(floor(w.mean_avgT / 2) * 2 AS INTEGER) AS band,
             avg(s.deaths) OVER (PARTITION BY s.nuts, s.year) AS usual
      FROM s JOIN bridge b ON b.year = s.year AND b.week = s.week JOIN weather w ON w.nuts = s.nuts AND w.year = s.year AND w.month = b.month
      JOIN nuts n ON n.nuts_code = s.nuts WHERE s.deaths IS NOT NULL AND w.mean_avgT IS NOT NULL),
g AS (SELECT country_name, band, count(*) AS weeks, sum(deaths) AS deaths, avg(deaths / usual) AS level FROM r WHERE usual <> 0 GROUP BY country_name, band),
o AS (SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY level, band) AS place
      FROM (SELECT *, avg(weeks) OVER (PARTITION BY country_name) AS average FROM g) WHERE weeks >= average),
m AS (SELECT country_name, band, level FROM o WHERE place = 1)
SELECT g.country_name, any_value(m.band) AS mildest_band, sum(g.weeks) AS weeks, sum(g.deaths) AS deaths,
       sum(CASE WHEN g.band < m.band AND g.level <> 0 THEN g.deaths * (1 - m.level / g.level) ELSE 0 END) AS cold_deaths,
       sum(CASE WHEN g.band > m.band AND g.level <> 0 THEN g.deaths * (1 - m.level / g.level) ELSE 0 END) AS heat_deaths
FROM g JOIN m ON m.country_name = g.country_name GROUP BY g.country_name
