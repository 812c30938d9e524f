-- Per trimmed, lower-cased keyword: rows, spellings, distinct metric pairs and conflict flag.
SELECT lower(regexp_replace(keyword_term, '^\s+|\s+$', '', 'g')) AS keyword_key, count(*) AS row_count,
       count(DISTINCT keyword_term) AS spelling_count,
       count(DISTINCT {'d': mean_demand, 'g': growth_rate}) AS metric_count,
       count(DISTINCT {'d': mean_demand, 'g': growth_rate}) > 1 AS conflicting
FROM trend_features GROUP BY ALL
