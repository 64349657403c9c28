SELECT * FROM mortality
