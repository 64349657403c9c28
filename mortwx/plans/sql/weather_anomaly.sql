SELECT nuts, year, month, mean_avgT, avg(mean_avgT) OVER (PARTITION BY nuts, month) AS climate,
       mean_avgT - avg(mean_avgT) OVER (PARTITION BY nuts, month) AS anomaly
FROM weather WHERE mean_avgT IS NOT NULL
