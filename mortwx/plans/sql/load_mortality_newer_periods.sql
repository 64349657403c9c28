WITH m AS (SELECT m.*, f.landed_at FROM mortality_files m JOIN landed_files f ON f.file_id = m.file_id),
old AS (SELECT year, week FROM m WHERE landed_at < TIMESTAMP '2022-01-01 00:00:00' AND year IS NOT NULL AND week IS NOT NULL),
latest AS (SELECT max(year) AS y, max(week) FILTER (WHERE year = (SELECT max(year) FROM old)) AS w FROM old)
SELECT year, week, nuts, sex, age, number FROM m, latest
WHERE landed_at >= TIMESTAMP '2022-01-01 00:00:00' AND year IS NOT NULL AND week IS NOT NULL
  AND (latest.y IS NULL OR year > latest.y OR (year = latest.y AND week > latest.w))
