WITH h AS (SELECT nuts, year, month AS hottest_month, mean_maxT AS max_t,
                  row_number() OVER (PARTITION BY nuts, year ORDER BY mean_maxT DESC, month ASC NULLS LAST) AS rn
           FROM weather WHERE mean_maxT IS NOT NULL),
c AS (SELECT nuts, year, month AS coldest_month, mean_minT AS min_t,
             row_number() OVER (PARTITION BY nuts, year ORDER BY mean_minT ASC, month ASC NULLS LAST) AS rn
      FROM weather WHERE mean_minT IS NOT NULL)
SELECT h.nuts, h.year, h.hottest_month, h.max_t, c.coldest_month, c.min_t
FROM h JOIN c ON c.nuts IS NOT DISTINCT FROM h.nuts AND c.year = h.year AND c.rn = 1
WHERE h.rn = 1
