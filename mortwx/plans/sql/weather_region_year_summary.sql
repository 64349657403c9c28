SELECT nuts, year, count(*) AS months, avg(mean_avgT) AS mean_avgT, sum(precipitation) AS precipitation, sum(snow) AS snow
FROM weather GROUP BY nuts, year
