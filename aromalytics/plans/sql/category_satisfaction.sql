-- Per trend category: all rows and the rounded mean rating as given.
SELECT trend_category, count(*) AS product_volume,
       round_even(avg(CAST(rating_value AS DECIMAL(20,6))), 2) AS avg_satisfaction_score
FROM (SELECT CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value, CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category FROM perfumes)
GROUP BY trend_category
ORDER BY avg_satisfaction_score DESC NULLS LAST, trend_category
