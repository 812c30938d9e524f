-- Per brand key and trend category: products and share of the brand's catalogue.
WITH p AS (
  SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category
  FROM perfumes),
c AS (SELECT brand_key, trend_category, count(*) AS product_count FROM p GROUP BY ALL)
SELECT brand_key, trend_category, product_count,
       product_count / sum(product_count) OVER (PARTITION BY brand_key) AS share
FROM c
