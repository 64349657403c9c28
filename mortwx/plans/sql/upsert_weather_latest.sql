WITH l AS (SELECT p.*, f.landed_at FROM weather_parsed p JOIN landed_files f ON f.file_id = p.file_id
           WHERE p.year IS NOT NULL AND p.month IS NOT NULL AND p.nuts IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY year, month, nuts ORDER BY landed_at DESC, file_id DESC, line_no DESC) AS rn FROM l)
SELECT year, month, nuts, mean_maxT, mean_minT, mean_avgT, precipitation, snow FROM k WHERE rn = 1
