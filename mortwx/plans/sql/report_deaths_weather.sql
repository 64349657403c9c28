SELECT year, month, week, nuts, totalmort, mean_maxt, mean_mint, mean_avgt, precipitation, snow
FROM mart WHERE year >= 2015 AND year < 2019 AND nuts IN (SELECT nuts_code FROM flagship_codes)
