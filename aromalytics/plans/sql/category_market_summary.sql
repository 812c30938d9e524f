-- Per trend category and keyword metrics: products with a name, rounded mean rating, demand and growth.
WITH p AS (
  SELECT perfume_name, CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value,
         CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category
  FROM perfumes),
t AS (SELECT lower(keyword_term) AS trend_category, CASE WHEN isnan(mean_demand) THEN NULL ELSE mean_demand END AS mean_demand,
             CASE WHEN isnan(growth_rate) THEN NULL ELSE growth_rate END AS growth_rate FROM trend_features)
SELECT p.trend_category, count(perfume_name) AS product_count,
       round_even(avg(CAST(rating_value AS DECIMAL(20,6))), 2) AS avg_product_rating,
       t.mean_demand AS market_search_volume, t.growth_rate AS market_growth_trend
FROM p JOIN t ON p.trend_category = t.trend_category
GROUP BY p.trend_category, t.mean_demand, t.growth_rate
ORDER BY market_search_volume DESC NULLS LAST, trend_category, market_growth_trend DESC NULLS LAST
