WITH d AS (SELECT m.nuts, m.year, b.month, sum(m.number) AS deaths, count(DISTINCT m.week) AS weeks
           FROM mortality m JOIN bridge b ON b.year = m.year AND b.week = m.week GROUP BY m.nuts, m.year, b.month),
j AS (SELECT coalesce(d.nuts, w.nuts) AS nuts, coalesce(d.year, w.year) AS year, coalesce(d.month, w.month) AS month,
             d.nuts IS NOT NULL AS has_deaths, d.deaths, d.weeks, w.nuts IS NOT NULL AS has_weather,
             w.mean_maxT, w.mean_minT, w.mean_avgT, w.precipitation, w.snow
      FROM d FULL JOIN weather w ON w.nuts = d.nuts AND w.year = d.year AND w.month = d.month)
SELECT j.*, n.country_name, n.region_name, n.province_name, n.area_name FROM j LEFT JOIN nuts n ON n.nuts_code = j.nuts
