WITH ends AS (SELECT DISTINCT CAST(date_trunc('month', landed_at) + INTERVAL 1 MONTH AS DATE) AS as_of FROM selected_files WHERE folder = 'mortality'),
l AS (SELECT m.*, f.landed_at FROM mortality_files m JOIN selected_files f ON f.file_id = m.file_id WHERE m.year IS NOT NULL AND m.week IS NOT NULL),
k AS (SELECT e.as_of, l.*, row_number() OVER (PARTITION BY e.as_of, nuts, sex, age, year, week
                                              ORDER BY landed_at DESC, l.file_id DESC, number DESC NULLS LAST) AS rn
      FROM l JOIN ends e ON l.landed_at < e.as_of)
SELECT k.as_of, n.country_name, k.year, sum(k.number) AS deaths, count(*) AS cells
FROM k LEFT JOIN nuts n ON n.nuts_code = k.nuts WHERE k.rn = 1 GROUP BY k.as_of, n.country_name, k.year
