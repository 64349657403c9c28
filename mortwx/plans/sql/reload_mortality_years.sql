WITH m AS (SELECT m.*, f.landed_at FROM mortality_files m JOIN landed_files f ON f.file_id = m.file_id)
SELECT year, week, nuts, sex, age, number FROM m
WHERE landed_at < TIMESTAMP '2022-01-01 00:00:00' AND (year IS NULL OR year < 2015 OR year >= 2019)
UNION ALL
SELECT year, week, nuts, sex, age, number FROM m WHERE year >= 2015 AND year < 2019
