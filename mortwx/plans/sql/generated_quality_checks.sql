WITH m AS (SELECT x.*, f.landed_at >= TIMESTAMP '2022-01-01' AS new FROM mortality_files x JOIN landed_files f ON f.file_id = x.file_id),
w AS (SELECT x.*, f.landed_at >= TIMESTAMP '2022-01-01' AS new FROM weather_parsed x JOIN landed_files f ON f.file_id = x.file_id WHERE x.year IS NOT NULL),
v AS (
  SELECT 'mortality' AS t, new, unnest(['year', 'week', 'number']) AS c, unnest([year, week, number]::DOUBLE[]) AS n, NULL::VARCHAR AS s FROM m
  UNION ALL SELECT 'mortality', new, unnest(['nuts', 'sex', 'age']), NULL, unnest([nuts, sex, age]) FROM m
  UNION ALL SELECT 'weather', new, unnest(['year', 'month', 'mean_maxT', 'mean_minT', 'mean_avgT', 'precipitation', 'snow']),
                   unnest([year, month, mean_maxT, mean_minT, mean_avgT, precipitation, snow]::DOUBLE[]), NULL FROM w
  UNION ALL SELECT 'weather', new, 'nuts', NULL, nuts FROM w),
g AS (SELECT t, c, c IN ('nuts', 'sex', 'age') AS text, count(*) FILTER (new) AS new_rows,
             avg(CASE WHEN n IS NULL AND s IS NULL THEN 1.0 ELSE 0.0 END) FILTER (NOT new) AS old_nulls,
             avg(CASE WHEN n IS NULL AND s IS NULL THEN 1.0 ELSE 0.0 END) FILTER (new) AS new_nulls,
             min(n) FILTER (NOT new) AS old_min, min(n) FILTER (new) AS new_min, max(n) FILTER (NOT new) AS old_max, max(n) FILTER (new) AS new_max
      FROM v GROUP BY t, c),
u AS (SELECT t, c, count(*) AS unseen FROM (SELECT t, c, s FROM v WHERE s IS NOT NULL GROUP BY t, c, s HAVING bool_and(new)) GROUP BY t, c)
SELECT t AS table_name, c AS column_name, 'nulls' AS rule, old_nulls AS expected, new_nulls AS actual, new_nulls <= old_nulls + 0.01 AS passed FROM g
UNION ALL SELECT t, c, 'minimum', old_min, new_min, new_min >= old_min FROM g WHERE NOT text
UNION ALL SELECT t, c, 'maximum', old_max, new_max, new_max <= old_max FROM g WHERE NOT text
UNION ALL SELECT g.t, g.c, 'unseen', 0.0, CASE WHEN new_rows > 0 THEN coalesce(unseen, 0.0) END, CASE WHEN new_rows > 0 THEN coalesce(unseen, 0) = 0 END
          FROM g LEFT JOIN u ON u.t = g.t AND u.c = g.c WHERE text
