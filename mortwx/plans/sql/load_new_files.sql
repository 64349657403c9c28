WITH c AS (SELECT file_id, count(*) AS n FROM mortality_files GROUP BY file_id
           UNION ALL SELECT file_id, count(*) FROM weather_parsed WHERE year IS NOT NULL GROUP BY file_id
           UNION ALL SELECT l.file_id, count(*) FROM sheet l
           JOIN sheet c ON c.file_id = l.file_id AND c.country IS NOT NULL AND c.code = substr(l.code, 1, 2)
           JOIN sheet r1 ON r1.file_id = l.file_id AND r1.level_1 IS NOT NULL AND r1.code = substr(l.code, 1, 3)
           JOIN sheet r2 ON r2.file_id = l.file_id AND r2.level_2 IS NOT NULL AND r2.code = substr(l.code, 1, 4)
           WHERE l.level_3 IS NOT NULL GROUP BY l.file_id)
SELECT f.file_id, f.folder, CASE WHEN f.landed_at < TIMESTAMP '2022-01-01' THEN 1 ELSE 2 END AS run, coalesce(c.n, 0) AS rows_stored
FROM selected_files f LEFT JOIN c ON c.file_id = f.file_id
