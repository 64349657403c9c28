WITH l AS (SELECT m.*, f.landed_at FROM mortality_files m JOIN landed_files f ON f.file_id = m.file_id
           WHERE m.year IS NOT NULL AND m.week IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY nuts, sex, age, year, week
                                   ORDER BY landed_at DESC, file_id DESC, number DESC NULLS LAST) AS rn FROM l)
SELECT year, week, nuts, sex, age, number FROM k WHERE rn = 1
