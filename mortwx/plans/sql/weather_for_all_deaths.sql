WITH d AS (SELECT m.nuts, m.year, b.month, sum(m.number) AS deaths
           FROM mortality m JOIN bridge b ON b.year = m.year AND b.week = m.week GROUP BY m.nuts, m.year, b.month),
a AS (SELECT * FROM (VALUES (5, 'own'), (4, 'province'), (3, 'region'), (2, 'country')) AS t(n, area)),
f AS (SELECT d.nuts, d.year, d.month, a.n, a.area, count(*) AS sources, avg(w.mean_maxT) AS mean_maxT, avg(w.mean_minT) AS mean_minT,
             avg(w.mean_avgT) AS mean_avgT, avg(w.precipitation) AS precipitation, avg(w.snow) AS snow
      FROM d CROSS JOIN a JOIN weather w ON w.year = d.year AND w.month = d.month
       AND CASE WHEN a.n = 5 THEN w.nuts = d.nuts ELSE substr(w.nuts, 1, a.n) = substr(d.nuts, 1, a.n) END
      GROUP BY d.nuts, d.year, d.month, a.n, a.area),
p AS (SELECT *, row_number() OVER (PARTITION BY nuts, year, month ORDER BY n DESC) AS place FROM f)
SELECT d.nuts, d.year, d.month, d.deaths, p.area, coalesce(p.sources, 0) AS sources, p.mean_maxT, p.mean_minT, p.mean_avgT, p.precipitation, p.snow
FROM d LEFT JOIN p ON p.place = 1 AND p.nuts = d.nuts AND p.year = d.year AND p.month = d.month
