-- Per trend category over keyword-joined rows: rounded mean rating and mean search volume.
WITH p AS (SELECT CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value, CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category FROM perfumes),
t AS (SELECT lower(keyword_term) AS trend_category, CASE WHEN isnan(mean_demand) THEN NULL ELSE mean_demand END AS mean_demand FROM trend_features)
SELECT p.trend_category,
       round_even(avg(CAST(rating_value AS DECIMAL(20,6))), 2) AS avg_product_rating,
       round_even(avg(CAST(mean_demand AS DECIMAL(20,6))), 2) AS avg_search_volume
FROM p JOIN t ON p.trend_category = t.trend_category
GROUP BY p.trend_category
ORDER BY avg_search_volume DESC NULLS LAST, trend_category
