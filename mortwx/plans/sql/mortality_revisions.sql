SELECT nuts, sex, age, year, week, count(DISTINCT file_id) AS files, count(DISTINCT number) AS "values",
       min(number) AS min_number, max(number) AS max_number
FROM mortality_files WHERE year IS NOT NULL AND week IS NOT NULL
GROUP BY nuts, sex, age, year, week HAVING count(DISTINCT file_id) >= 2
