-- Five fastest-growing keyword rows.
SELECT keyword_term, CASE WHEN isnan(growth_rate) THEN NULL ELSE growth_rate END AS growth_rate, CASE WHEN isnan(mean_demand) THEN NULL ELSE mean_demand END AS mean_demand
FROM trend_features
ORDER BY growth_rate DESC NULLS LAST, keyword_term ASC NULLS LAST, mean_demand DESC NULLS LAST
LIMIT 5
