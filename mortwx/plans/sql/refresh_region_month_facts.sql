WITH m AS (SELECT x.*, b.month, f.landed_at < TIMESTAMP '2022-01-01' AS early
           FROM mortality_files x JOIN landed_files f ON f.file_id = x.file_id JOIN bridge b ON b.year = x.year AND b.week = x.week),
d AS (SELECT nuts, year, month, sum(number) AS deaths, sum(number) FILTER (early) AS deaths_before, count(DISTINCT week) AS weeks,
             count(DISTINCT week) FILTER (early) AS weeks_before FROM m GROUP BY nuts, year, month),
w AS (SELECT x.nuts, x.year, x.month, f.landed_at < TIMESTAMP '2022-01-01' AS early
      FROM weather_parsed x JOIN landed_files f ON f.file_id = x.file_id WHERE x.year IS NOT NULL),
j AS (SELECT coalesce(d.nuts, w.nuts) AS nuts, coalesce(d.year, w.year) AS year, coalesce(d.month, w.month) AS month, d.deaths, d.deaths_before,
             coalesce(weeks, 0) AS weeks, coalesce(weeks_before, 0) AS weeks_before, w.nuts IS NOT NULL AND NOT w.early AS weather_added,
             coalesce(weeks_before, 0) = 0 AND NOT coalesce(w.early, false) AS added
      FROM d FULL JOIN w ON w.nuts = d.nuts AND w.year = d.year AND w.month = d.month)
SELECT nuts, year, month, CASE WHEN added THEN 'added' ELSE 'changed' END AS change, deaths_before, deaths AS deaths_after, weather_added
FROM j WHERE added OR weather_added OR weeks <> weeks_before OR deaths IS DISTINCT FROM deaths_before
