-- Per trend category: brands' mean sentiment over distinct scored records, weighted by their products there.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
b AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, avg(sentiment_score) AS s
      FROM d WHERE brand IS NOT NULL AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score) GROUP BY ALL),
p AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key,
             CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
                  WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
                  WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
                  ELSE 'perfume' END AS trend_category,
             count(*) AS products
      FROM perfumes WHERE brand IS NOT NULL GROUP BY ALL)
SELECT trend_category, count(*) AS brand_count, CAST(sum(products) AS BIGINT) AS product_count,
       sum(products * s) / sum(products) AS avg_sentiment
FROM p JOIN b USING (brand_key) GROUP BY trend_category
