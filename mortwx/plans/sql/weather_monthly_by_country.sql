SELECT n.country_name, w.year, w.month, avg(w.mean_maxT) AS mean_maxT, avg(w.mean_minT) AS mean_minT,
       avg(w.mean_avgT) AS mean_avgT, avg(w.precipitation) AS precipitation, avg(w.snow) AS snow, count(*) AS regions
FROM weather w JOIN nuts n ON w.nuts = n.nuts_code GROUP BY n.country_name, w.year, w.month
