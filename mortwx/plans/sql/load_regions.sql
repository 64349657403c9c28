SELECT * FROM nuts
