-- Every catalogue row with its trend category (NaN ratings as NULL).
SELECT product_id, brand, perfume_name, CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value, main_accords,
       CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category
FROM perfumes
