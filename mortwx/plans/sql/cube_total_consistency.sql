WITH agg_obs AS (
  SELECT geo, sex, age, unnest(obs) AS o FROM mortality_series
  WHERE length(geo) BETWEEN 2 AND 4 AND sex IN ('M', 'F')
    AND age IN ('Y_LT10', 'Y10-19', 'Y20-29', 'Y30-39', 'Y40-49', 'Y50-59', 'Y60-69', 'Y70-79', 'Y80-89', 'Y_GE90')),
t AS (SELECT geo, sex, age,
        CASE WHEN strpos(o.time_period, '-') > 0 THEN trim(split_part(o.time_period, '-', 1)) END AS yt,
        CASE WHEN strpos(o.time_period, '-') > 0 THEN trim(substr(o.time_period, strpos(o.time_period, '-') + 1)) END AS wt,
        trim(o.obs_value) AS vt FROM agg_obs),
c AS (SELECT geo, sex, age,
        CASE WHEN regexp_full_match(yt, '[+-]?[0-9]+') THEN TRY_CAST(yt AS INTEGER) END AS year,
        CASE WHEN regexp_full_match(wt, '[+-]?[0-9]+') THEN TRY_CAST(wt AS INTEGER) END AS week,
        CASE WHEN regexp_full_match(vt, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             THEN TRY_CAST(trunc(TRY_CAST(vt AS DOUBLE)) AS INTEGER) END AS value FROM t),
r AS (SELECT geo, sex, age, year, week, sum(value) AS reported FROM c
      WHERE year IS NOT NULL AND week IS NOT NULL AND value IS NOT NULL GROUP BY geo, sex, age, year, week)
SELECT r.geo, r.sex, r.age, r.year, r.week, r.reported,
       coalesce((SELECT sum(m.number) FROM mortality m WHERE m.sex = r.sex AND m.age = r.age AND m.year = r.year
                 AND m.week = r.week AND starts_with(m.nuts, r.geo)), 0) AS leaves,
       r.reported - coalesce((SELECT sum(m.number) FROM mortality m WHERE m.sex = r.sex AND m.age = r.age AND m.year = r.year
                 AND m.week = r.week AND starts_with(m.nuts, r.geo)), 0) AS difference
FROM r
