WITH l AS (
  SELECT country_name, totalmort, 'mean_maxt' AS measure, mean_maxt AS v FROM mart
  UNION ALL SELECT country_name, totalmort, 'mean_mint', mean_mint FROM mart
  UNION ALL SELECT country_name, totalmort, 'mean_avgt', mean_avgt FROM mart
  UNION ALL SELECT country_name, totalmort, 'precipitation', precipitation FROM mart
  UNION ALL SELECT country_name, totalmort, 'snow', snow FROM mart)
SELECT country_name, measure, count(*) FILTER (WHERE totalmort IS NOT NULL AND v IS NOT NULL) AS pairs,
  CASE WHEN count(*) FILTER (WHERE totalmort IS NOT NULL AND v IS NOT NULL) >= 2
        AND var_pop(v) FILTER (WHERE totalmort IS NOT NULL) > 0 AND var_pop(totalmort) FILTER (WHERE v IS NOT NULL) > 0
       THEN corr(totalmort, v) END AS corr
FROM l GROUP BY country_name, measure
