SELECT file_id, count(*) AS rows,
       count(*) FILTER (WHERE year IS NULL OR week IS NULL) AS null_period,
       count(*) FILTER (WHERE year IS NOT NULL AND week IS NOT NULL
                          AND (week < 1 OR week > weekofyear(make_date(year, 12, 28)))) AS bad_week
FROM mortality_files GROUP BY file_id
