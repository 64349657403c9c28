WITH a AS (SELECT n.country_name, m.year, m.age,
                  coalesce(sum(CASE WHEN m.sex = 'M' THEN m.number END), 0) AS male,
                  coalesce(sum(CASE WHEN m.sex = 'F' THEN m.number END), 0) AS female
           FROM mortality m JOIN nuts n ON m.nuts = n.nuts_code WHERE m.year IS NOT NULL AND m.number IS NOT NULL
           GROUP BY n.country_name, m.year, m.age)
SELECT country_name, year, age, male, female, CASE WHEN female <> 0 THEN male / female END AS ratio FROM a
