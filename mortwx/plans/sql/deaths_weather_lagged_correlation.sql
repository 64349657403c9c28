WITH r AS (
  SELECT m.country_name, m.totalmort, p.mean_avgT AS lagged FROM mart m
  LEFT JOIN weather p ON p.nuts = m.nuts AND p.year * 12 + p.month = m.year * 12 + m.month - 1
  WHERE m.totalmort IS NOT NULL)
SELECT country_name, count(lagged) AS pairs,
  CASE WHEN count(lagged) >= 2 AND var_pop(lagged) > 0 AND var_pop(totalmort) FILTER (WHERE lagged IS NOT NULL) > 0
       THEN corr(totalmort, lagged) END AS corr
FROM r GROUP BY country_name
