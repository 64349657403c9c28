SELECT f.file_id, f.folder,
  CAST(CASE WHEN f.folder = 'mortality' THEN (SELECT count(*) FROM death_series s WHERE s.file_id = f.file_id)
            ELSE (SELECT count(*) FROM weather_rows w WHERE w.file_id = f.file_id) END AS BIGINT) AS rows_read,
  CAST(CASE WHEN f.folder = 'mortality' THEN (SELECT count(*) FROM mortality_files m WHERE m.file_id = f.file_id)
            ELSE (SELECT count(*) FROM weather_parsed w WHERE w.file_id = f.file_id AND w.year IS NOT NULL) END AS BIGINT) AS rows_stored
FROM selected_files f WHERE f.folder IN ('mortality', 'weather')
