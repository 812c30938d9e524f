-- Every product and keyword row whose name equals the keyword ignoring case.
SELECT p.product_id, p.brand, p.perfume_name, t.keyword_term,
       CASE WHEN isnan(t.mean_demand) THEN NULL ELSE t.mean_demand END AS mean_demand, CASE WHEN isnan(t.growth_rate) THEN NULL ELSE t.growth_rate END AS growth_rate
FROM perfumes p JOIN trend_features t ON lower(p.perfume_name) = lower(t.keyword_term)
