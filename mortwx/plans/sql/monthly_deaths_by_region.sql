SELECT m.nuts, m.year, b.month, sum(m.number) AS deaths, count(DISTINCT m.week) AS weeks
FROM mortality m JOIN bridge b ON b.year = m.year AND b.week = m.week GROUP BY m.nuts, m.year, b.month
