-- Shared definitions: the four stored tables (and their per-file variants)
-- derived from the raw landing relations, in DuckDB's dialect.
selected_files AS (
  SELECT file_id, folder, file_name, landed_at FROM landed_files
  WHERE (folder = 'mortality' AND ends_with(file_name, 'xml'))
     OR (folder IN ('weather', 'nuts') AND ends_with(file_name, 'csv'))
),
mortality_series AS (
  SELECT * FROM death_series
  WHERE file_id IN (SELECT file_id FROM selected_files WHERE folder = 'mortality')
),
mortality_obs AS (
  SELECT file_id, geo, sex, age, unnest(obs) AS o
  FROM mortality_series
  WHERE length(geo) = 5 AND sex IN ('M', 'F')
    AND age IN ('Y_LT10', 'Y10-19', 'Y20-29', 'Y30-39', 'Y40-49', 'Y50-59', 'Y60-69', 'Y70-79', 'Y80-89', 'Y_GE90')
),
mortality_text AS (
  SELECT file_id, geo AS nuts, sex, age, o.obs_status AS obs_status,
         CASE WHEN strpos(o.time_period, '-') > 0 THEN trim(regexp_replace(split_part(o.time_period, '-', 1), '^Y', '')) END AS year_text,
         CASE WHEN strpos(o.time_period, '-') > 0 THEN trim(substr(o.time_period, strpos(o.time_period, '-') + 1)) END AS week_text,
         trim(o.obs_value) AS value_text
  FROM mortality_obs
),
mortality_files AS (
  SELECT CASE WHEN regexp_full_match(year_text, '[+-]?[0-9]+') THEN TRY_CAST(year_text AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(week_text, '[+-]?[0-9]+') THEN TRY_CAST(week_text AS INTEGER) END AS week,
         nuts, sex, age,
         CASE WHEN regexp_full_match(value_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trunc(TRY_CAST(value_text AS DOUBLE)) AS INTEGER) END AS number,
         file_id, obs_status
  FROM mortality_text
),
mortality AS (
  SELECT year, week, nuts, sex, age, number FROM mortality_files
),
weather_lines AS (
  SELECT * FROM weather_rows
  WHERE file_id IN (SELECT file_id FROM selected_files WHERE folder = 'weather')
),
weather_numbers AS (
  SELECT file_id, line_no, nuts, mean_max_t, mean_min_t, mean_avg, mean_pre, mean_snow,
         CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END AS year_d,
         CASE WHEN regexp_full_match(trim(month), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END AS month_d,
         CASE WHEN regexp_full_match(trim(mean_max_t), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_max_t) AS DOUBLE) END AS mean_maxT,
         CASE WHEN regexp_full_match(trim(mean_min_t), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_min_t) AS DOUBLE) END AS mean_minT,
         CASE WHEN regexp_full_match(trim(mean_avg), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_avg) AS DOUBLE) END AS mean_avgT,
         CASE WHEN regexp_full_match(trim(mean_pre), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_pre) AS DOUBLE) END AS precipitation,
         CASE WHEN regexp_full_match(trim(mean_snow), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_snow) AS DOUBLE) END AS snow
  FROM weather_lines
),
weather_parsed AS (
  SELECT file_id, line_no, TRY_CAST(trunc(year_d) AS INTEGER) AS year, TRY_CAST(trunc(month_d) AS INTEGER) AS month,
         nuts, mean_maxT, mean_minT, mean_avgT, precipitation, snow,
         mean_max_t, mean_min_t, mean_avg, mean_pre, mean_snow
  FROM weather_numbers
),
weather AS (
  SELECT year, month, nuts, mean_maxT, mean_minT, mean_avgT, precipitation, snow
  FROM weather_parsed WHERE year IS NOT NULL
),
sheet AS (
  SELECT * FROM region_sheet
  WHERE file_id IN (SELECT file_id FROM selected_files WHERE folder = 'nuts')
),
nuts AS (
  SELECT rtrim(l.code) AS nuts_code, c.country AS country_name, r1.level_1 AS region_name,
         r2.level_2 AS province_name, l.level_3 AS area_name
  FROM sheet l
  JOIN sheet c ON c.file_id = l.file_id AND c.country IS NOT NULL AND c.code = substr(l.code, 1, 2)
  JOIN sheet r1 ON r1.file_id = l.file_id AND r1.level_1 IS NOT NULL AND r1.code = substr(l.code, 1, 3)
  JOIN sheet r2 ON r2.file_id = l.file_id AND r2.level_2 IS NOT NULL AND r2.code = substr(l.code, 1, 4)
  WHERE l.level_3 IS NOT NULL
),
dates AS (
  SELECT CAST(start_date + CAST(i AS INTEGER) AS DATE) AS date,
         CAST(month(start_date + CAST(i AS INTEGER)) AS INTEGER) AS month,
         CAST(weekofyear(start_date + CAST(i AS INTEGER)) AS INTEGER) AS week,
         CAST(year(start_date + CAST(i AS INTEGER)) AS INTEGER) AS year
  FROM (SELECT start_date, unnest(generate_series(0, days - 1)) AS i FROM calendar_span WHERE calendar = 'dates' AND days > 0)
),
bridge AS (
  SELECT year, week, min(month) AS month FROM dates GROUP BY year, week
),
flagship_codes AS (
  SELECT DISTINCT nuts_code FROM nuts
  WHERE country_name IN (SELECT country_name FROM nuts WHERE substr(nuts_code, 1, 2) = 'QA')
),
mart AS (
  SELECT n.country_name, w.year, b.month, w.week, w.nuts, w.totalmort,
         we.mean_maxT AS mean_maxt, we.mean_minT AS mean_mint, we.mean_avgT AS mean_avgt,
         we.precipitation, we.snow
  FROM (SELECT year, week, nuts, sum(number) AS totalmort FROM mortality GROUP BY year, week, nuts) w
  JOIN nuts n ON n.nuts_code = w.nuts
  JOIN bridge b ON b.year = w.year AND b.week = w.week
  JOIN weather we ON we.year = w.year AND we.month = b.month AND we.nuts = w.nuts
)
