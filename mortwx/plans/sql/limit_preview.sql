SELECT * FROM mortality ORDER BY year ASC NULLS FIRST, week ASC NULLS FIRST, nuts ASC NULLS FIRST,
  sex ASC NULLS FIRST, age ASC NULLS FIRST, number ASC NULLS FIRST LIMIT 20
