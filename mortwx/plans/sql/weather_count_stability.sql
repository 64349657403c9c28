WITH c AS (SELECT n.country_name, w.year, count(*) AS k FROM weather w LEFT JOIN nuts n ON w.nuts = n.nuts_code
           GROUP BY n.country_name, w.year)
SELECT country_name, count(*) AS years, min(k) AS min_count, max(k) AS max_count, min(k) = max(k) AS stable
FROM c GROUP BY country_name
