SELECT file_id, line_no, 'year' AS reason FROM weather_parsed WHERE year IS NULL
UNION ALL
SELECT file_id, line_no, 'measure' FROM weather_parsed WHERE year IS NOT NULL AND (
     (trim(mean_max_t) <> '' AND mean_maxT IS NULL) OR (trim(mean_min_t) <> '' AND mean_minT IS NULL)
  OR (trim(mean_avg) <> '' AND mean_avgT IS NULL) OR (trim(mean_pre) <> '' AND precipitation IS NULL)
  OR (trim(mean_snow) <> '' AND snow IS NULL))
UNION ALL
SELECT file_id, line_no, 'region' FROM weather_parsed WHERE year IS NOT NULL
  AND (nuts IS NULL OR nuts NOT IN (SELECT nuts_code FROM nuts))
