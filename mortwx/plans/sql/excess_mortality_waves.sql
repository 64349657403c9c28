WITH l AS (SELECT m.*, f.landed_at FROM mortality_files m JOIN landed_files f ON f.file_id = m.file_id WHERE m.year IS NOT NULL AND m.week IS NOT NULL),
k AS (SELECT *, row_number() OVER (PARTITION BY nuts, sex, age, year, week ORDER BY landed_at DESC, file_id DESC, number DESC NULLS LAST) AS rn FROM l),
w AS (SELECT n.country_name, k.year, k.week, sum(k.number) AS deaths,
             CAST(make_date(k.year, 1, 4) AS DATE) - CAST(isodow(make_date(k.year, 1, 4)) AS INTEGER) + 1 + 7 * (k.week - 1) AS monday
      FROM k JOIN nuts n ON n.nuts_code = k.nuts WHERE rn = 1 AND k.year BETWEEN 1 AND 9998 AND k.week BETWEEN 1 AND 53
      GROUP BY n.country_name, k.year, k.week HAVING sum(k.number) IS NOT NULL),
v AS (SELECT * FROM w WHERE isoyear(monday) = year),
b AS (SELECT v.*, (SELECT avg(p.deaths) FROM v p WHERE p.country_name = v.country_name AND p.week = least(v.week, 52) AND p.year BETWEEN v.year - 5 AND v.year - 1) AS baseline FROM v),
r AS (SELECT *, date_diff('day', DATE '1970-01-05', monday) // 7 - row_number() OVER (PARTITION BY country_name ORDER BY monday) AS run FROM b WHERE deaths > baseline)
SELECT country_name, arg_min(year, monday) AS first_year, arg_min(week, monday) AS first_week, arg_max(year, monday) AS last_year,
       arg_max(week, monday) AS last_week, count(*) AS weeks, sum(deaths) AS deaths, sum(deaths - baseline) AS excess, max(deaths) AS peak_deaths
FROM r GROUP BY country_name, run HAVING count(*) >= 4
