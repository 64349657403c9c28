WITH l AS (SELECT m.*, f.landed_at, f.landed_at >= TIMESTAMP '2022-06-01' AND f.landed_at < TIMESTAMP '2022-07-01' AS gone
           FROM mortality_files m JOIN landed_files f ON f.file_id = m.file_id WHERE m.year IS NOT NULL AND m.week IS NOT NULL),
a AS (SELECT *, row_number() OVER (PARTITION BY nuts, sex, age, year, week ORDER BY landed_at DESC, file_id DESC, number DESC NULLS LAST) AS rn FROM l),
b AS (SELECT *, row_number() OVER (PARTITION BY nuts, sex, age, year, week ORDER BY landed_at DESC, file_id DESC, number DESC NULLS LAST) AS rn FROM l WHERE NOT gone)
SELECT a.nuts, a.sex, a.age, a.year, a.week, a.number AS old_number, b.number AS new_number, b.nuts IS NULL AS removed
FROM a LEFT JOIN b ON b.rn = 1 AND b.nuts = a.nuts AND b.sex = a.sex AND b.age = a.age AND b.year = a.year AND b.week = a.week
WHERE a.rn = 1 AND (b.nuts IS NULL OR a.number IS DISTINCT FROM b.number)
