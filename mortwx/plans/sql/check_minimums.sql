SELECT 'weather_rows' AS check_name, count(*) AS actual, CAST(100 AS BIGINT) AS minimum, count(*) >= 100 AS passed FROM weather
UNION ALL
SELECT 'age_bands', count(*), CAST(10 AS BIGINT), count(*) >= 10 FROM (SELECT DISTINCT age FROM mortality)
