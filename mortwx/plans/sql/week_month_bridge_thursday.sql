SELECT CAST(year(d + (4 - isodow(d)) * INTERVAL 1 DAY) AS INTEGER) AS year,
       CAST(weekofyear(d) AS INTEGER) AS week,
       CAST(min(month(d + (4 - isodow(d)) * INTERVAL 1 DAY)) AS INTEGER) AS month
FROM (SELECT date AS d FROM dates) GROUP BY 1, 2
