-- Per trimmed, lower-cased brand: most used spelling (ties: smallest), spellings and products.
WITH s AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, brand, count(*) AS n FROM perfumes
           WHERE brand IS NOT NULL GROUP BY ALL)
SELECT brand_key, arg_min(brand, (-n, brand)) AS canonical_brand, count(*) AS variant_count,
       CAST(sum(n) AS BIGINT) AS product_count
FROM s GROUP BY brand_key
