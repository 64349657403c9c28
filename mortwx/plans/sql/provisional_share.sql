SELECT n.country_name, m.year, count(*) AS rows,
       count(*) FILTER (WHERE m.obs_status = 'p') AS provisional,
       count(*) FILTER (WHERE m.obs_status = 'e') AS estimated,
       count(m.obs_status) AS flagged
FROM mortality_files m LEFT JOIN nuts n ON m.nuts = n.nuts_code GROUP BY n.country_name, m.year
