WITH th AS (
  SELECT CAST(year(d + (4 - isodow(d)) * INTERVAL 1 DAY) AS INTEGER) AS year, CAST(weekofyear(d) AS INTEGER) AS week,
         CAST(min(month(d + (4 - isodow(d)) * INTERVAL 1 DAY)) AS INTEGER) AS month
  FROM (SELECT date AS d FROM dates) GROUP BY 1, 2)
SELECT b.year, b.week, b.month, th.month AS thursday_month,
       (th.month IS NULL OR th.month <> b.month) AS differs
FROM bridge b LEFT JOIN th ON th.year = b.year AND th.week = b.week
