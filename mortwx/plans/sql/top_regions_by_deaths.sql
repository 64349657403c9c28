WITH r AS (SELECT n.country_name, m.year, m.nuts, sum(coalesce(m.number, 0)) AS deaths
           FROM mortality m JOIN nuts n ON m.nuts = n.nuts_code WHERE m.year IS NOT NULL GROUP BY n.country_name, m.year, m.nuts),
k AS (SELECT *, row_number() OVER (PARTITION BY country_name, year ORDER BY deaths DESC, nuts ASC) AS rank FROM r)
SELECT country_name, year, CAST(rank AS INTEGER) AS rank, nuts, deaths FROM k WHERE rank <= 3
