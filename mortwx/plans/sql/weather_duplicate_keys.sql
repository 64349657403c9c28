WITH l AS (
  SELECT file_id,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(year), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(year) AS DOUBLE) END) AS INTEGER) AS year,
    TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(month), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(month) AS DOUBLE) END) AS INTEGER) AS month,
    nuts,
    CASE WHEN regexp_full_match(trim(mean_max_t), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_max_t) AS DOUBLE) END AS a,
    CASE WHEN regexp_full_match(trim(mean_min_t), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_min_t) AS DOUBLE) END AS b,
    CASE WHEN regexp_full_match(trim(mean_avg), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_avg) AS DOUBLE) END AS c,
    CASE WHEN regexp_full_match(trim(mean_pre), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_pre) AS DOUBLE) END AS d,
    CASE WHEN regexp_full_match(trim(mean_snow), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(mean_snow) AS DOUBLE) END AS e
  FROM weather_rows WHERE file_id IN (SELECT file_id FROM landed_files WHERE folder = 'weather'))
SELECT year, month, nuts, count(*) AS lines, count(DISTINCT file_id) AS files,
       count(DISTINCT struct_pack(a := a, b := b, c := c, d := d, e := e)) > 1 AS differing
FROM l WHERE year IS NOT NULL AND month IS NOT NULL AND nuts IS NOT NULL
GROUP BY year, month, nuts HAVING count(*) >= 2
