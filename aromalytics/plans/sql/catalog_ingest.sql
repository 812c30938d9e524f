-- The catalogue as loaded: every row and column, NaN ratings as NULL.
SELECT product_id, brand, perfume_name, CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value, rating_count, main_accords,
       longevity, gender, release_year, url
FROM perfumes
