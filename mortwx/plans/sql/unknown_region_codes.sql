SELECT 'mortality' AS source, nuts, count(*) AS rows FROM mortality
WHERE nuts NOT IN (SELECT nuts_code FROM nuts) OR nuts IS NULL GROUP BY nuts
UNION ALL
SELECT 'weather', nuts, count(*) FROM weather WHERE nuts NOT IN (SELECT nuts_code FROM nuts) OR nuts IS NULL GROUP BY nuts
