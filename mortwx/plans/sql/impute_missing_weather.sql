SELECT w.year, w.month, w.nuts,
  coalesce(w.mean_maxT, CASE WHEN p.mean_maxT IS NOT NULL AND n.mean_maxT IS NOT NULL THEN (p.mean_maxT + n.mean_maxT) / 2 ELSE coalesce(p.mean_maxT, n.mean_maxT) END) AS mean_maxT,
  coalesce(w.mean_minT, CASE WHEN p.mean_minT IS NOT NULL AND n.mean_minT IS NOT NULL THEN (p.mean_minT + n.mean_minT) / 2 ELSE coalesce(p.mean_minT, n.mean_minT) END) AS mean_minT,
  coalesce(w.mean_avgT, CASE WHEN p.mean_avgT IS NOT NULL AND n.mean_avgT IS NOT NULL THEN (p.mean_avgT + n.mean_avgT) / 2 ELSE coalesce(p.mean_avgT, n.mean_avgT) END) AS mean_avgT,
  coalesce(w.precipitation, CASE WHEN p.precipitation IS NOT NULL AND n.precipitation IS NOT NULL THEN (p.precipitation + n.precipitation) / 2 ELSE coalesce(p.precipitation, n.precipitation) END) AS precipitation,
  coalesce(w.snow, CASE WHEN p.snow IS NOT NULL AND n.snow IS NOT NULL THEN (p.snow + n.snow) / 2 ELSE coalesce(p.snow, n.snow) END) AS snow,
  CAST((w.mean_maxT IS NULL AND coalesce(p.mean_maxT, n.mean_maxT) IS NOT NULL)::INT
     + (w.mean_minT IS NULL AND coalesce(p.mean_minT, n.mean_minT) IS NOT NULL)::INT
     + (w.mean_avgT IS NULL AND coalesce(p.mean_avgT, n.mean_avgT) IS NOT NULL)::INT
     + (w.precipitation IS NULL AND coalesce(p.precipitation, n.precipitation) IS NOT NULL)::INT
     + (w.snow IS NULL AND coalesce(p.snow, n.snow) IS NOT NULL)::INT AS INTEGER) AS imputed
FROM weather w
LEFT JOIN weather p ON p.nuts = w.nuts AND p.year * 12 + p.month = w.year * 12 + w.month - 1
LEFT JOIN weather n ON n.nuts = w.nuts AND n.year * 12 + n.month = w.year * 12 + w.month + 1
