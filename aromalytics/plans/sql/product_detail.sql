-- Per lower-cased name: all columns of the lowest-id product with that name.
SELECT lower(perfume_name) AS name_key, product_id, brand, perfume_name, CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value,
       rating_count, main_accords, longevity, gender, release_year, url
FROM perfumes
WHERE perfume_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY lower(perfume_name) ORDER BY product_id) = 1
