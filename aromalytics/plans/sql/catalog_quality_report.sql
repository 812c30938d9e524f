-- Per catalogue column: rows, missing values (NULL, NaN, blank text) and distinct present values.
WITH cells AS (
  SELECT 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value FROM perfumes
  UNION ALL
  SELECT 'brand' AS column_name, CASE WHEN brand IS NULL OR regexp_replace(brand, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE brand END AS value FROM perfumes
  UNION ALL
  SELECT 'perfume_name' AS column_name, CASE WHEN perfume_name IS NULL OR regexp_replace(perfume_name, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE perfume_name END AS value FROM perfumes
  UNION ALL
  SELECT 'rating_value' AS column_name, CASE WHEN rating_value IS NULL OR isnan(rating_value) THEN NULL WHEN rating_value = 0 THEN '0.0' ELSE CAST(rating_value AS VARCHAR) END AS value FROM perfumes
  UNION ALL
  SELECT 'rating_count' AS column_name, CAST(rating_count AS VARCHAR) AS value FROM perfumes
  UNION ALL
  SELECT 'main_accords' AS column_name, CASE WHEN main_accords IS NULL OR regexp_replace(main_accords, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE main_accords END AS value FROM perfumes
  UNION ALL
  SELECT 'longevity' AS column_name, CASE WHEN longevity IS NULL OR regexp_replace(longevity, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE longevity END AS value FROM perfumes
  UNION ALL
  SELECT 'gender' AS column_name, CASE WHEN gender IS NULL OR regexp_replace(gender, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE gender END AS value FROM perfumes
  UNION ALL
  SELECT 'release_year' AS column_name, CAST(release_year AS VARCHAR) AS value FROM perfumes
  UNION ALL
  SELECT 'url' AS column_name, CASE WHEN url IS NULL OR regexp_replace(url, '^\s+|\s+$', '', 'g') = '' THEN NULL ELSE url END AS value FROM perfumes
)
SELECT column_name, count(*) AS row_count, count(*) - count(value) AS missing_count,
       count(DISTINCT value) AS distinct_count
FROM cells GROUP BY column_name
