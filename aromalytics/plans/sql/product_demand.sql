-- Ten product-keyword name matches with the highest demand.
SELECT p.product_id, p.brand, p.perfume_name, CASE WHEN isnan(p.rating_value) THEN NULL ELSE p.rating_value END AS rating_value,
       CASE WHEN isnan(t.mean_demand) THEN NULL ELSE t.mean_demand END AS mean_demand, CASE WHEN isnan(t.growth_rate) THEN NULL ELSE t.growth_rate END AS growth_rate
FROM perfumes p JOIN trend_features t ON lower(p.perfume_name) = lower(t.keyword_term)
ORDER BY mean_demand DESC NULLS LAST, p.product_id, t.keyword_term ASC NULLS LAST, growth_rate DESC NULLS LAST
LIMIT 10
