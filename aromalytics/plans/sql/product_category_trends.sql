-- Each product paired with every keyword row of its category.
WITH p AS (SELECT product_id, CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category FROM perfumes)
SELECT p.product_id, p.trend_category, t.keyword_term,
       CASE WHEN isnan(t.mean_demand) THEN NULL ELSE t.mean_demand END AS mean_demand, CASE WHEN isnan(t.growth_rate) THEN NULL ELSE t.growth_rate END AS growth_rate
FROM p JOIN trend_features t ON p.trend_category = lower(t.keyword_term)
