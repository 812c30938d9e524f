-- One row per repeated-listing group (brand and name trimmed, lower-cased), ratings on a 0-5 scale.
WITH g AS (
  SELECT *, CASE WHEN brand IS NOT NULL AND perfume_name IS NOT NULL
                 THEN lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) || chr(1) || lower(regexp_replace(perfume_name, '^\s+|\s+$', '', 'g'))
                 ELSE '#' || CAST(product_id AS VARCHAR) END AS group_key
  FROM perfumes)
SELECT product_id, brand, perfume_name,
       CASE WHEN isnan(rating_value) THEN NULL WHEN rating_value > 5 THEN rating_value / 2 ELSE rating_value END
         AS rating_value,
       rating_count, main_accords, longevity, gender, release_year, url,
       count(*) OVER (PARTITION BY group_key) AS duplicate_count
FROM g
QUALIFY row_number() OVER (PARTITION BY group_key ORDER BY rating_count DESC NULLS LAST, product_id) = 1
