SELECT file_id, geo, sex, age,
  CASE WHEN geo IS NULL OR length(geo) <> 5 THEN 'region'
       WHEN sex IS NULL OR sex NOT IN ('M', 'F') THEN 'sex'
       WHEN age IS NULL OR age NOT IN ('Y_LT10', 'Y10-19', 'Y20-29', 'Y30-39', 'Y40-49', 'Y50-59', 'Y60-69', 'Y70-79', 'Y80-89', 'Y_GE90') THEN 'age'
       ELSE 'no_observations' END AS reason,
  CAST(coalesce(len(obs), 0) AS BIGINT) AS observations
FROM mortality_series
WHERE NOT (coalesce(length(geo) = 5, false) AND coalesce(sex IN ('M', 'F'), false)
           AND coalesce(age IN ('Y_LT10', 'Y10-19', 'Y20-29', 'Y30-39', 'Y40-49', 'Y50-59', 'Y60-69', 'Y70-79', 'Y80-89', 'Y_GE90'), false)
           AND coalesce(len(obs), 0) > 0)
