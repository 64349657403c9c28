WITH w AS (SELECT DISTINCT nuts, year, week FROM mortality
           WHERE year IS NOT NULL AND week IS NOT NULL AND number IS NOT NULL),
e AS (SELECT nuts, year, week, CAST(weekofyear(make_date(year, 12, 28)) AS INTEGER) AS expected FROM w)
SELECT nuts, year, expected, count(*) FILTER (WHERE week BETWEEN 1 AND expected) AS present,
       expected - count(*) FILTER (WHERE week BETWEEN 1 AND expected) AS missing
FROM e GROUP BY nuts, year, expected
