-- Trend-view rows as JSON objects with explicit nulls.
SELECT product_id,
       CAST(json_object('brand', brand, 'perfume_name', perfume_name, 'rating_value', CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END,
                        'Main Accords', main_accords, 'Trend_Category', CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END) AS VARCHAR) AS record
FROM perfumes
