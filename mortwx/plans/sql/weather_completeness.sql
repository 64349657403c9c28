SELECT nuts, year, count(DISTINCT month) AS months, count(DISTINCT month) = 12 AS complete,
       min(month) AS first_month, max(month) AS last_month
FROM weather WHERE month BETWEEN 1 AND 12 GROUP BY nuts, year
