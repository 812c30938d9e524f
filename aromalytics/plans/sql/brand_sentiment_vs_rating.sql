-- Per brand key in both tables: products, mean 0-5 rating, posts and mean sentiment.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
c AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, count(*) AS product_count,
             avg(CASE WHEN isnan(rating_value) THEN NULL WHEN rating_value > 5 THEN rating_value / 2
                      ELSE rating_value END) AS avg_rating
      FROM perfumes WHERE brand IS NOT NULL GROUP BY ALL),
s AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, count(*) AS post_count, avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment
      FROM d WHERE brand IS NOT NULL GROUP BY ALL)
SELECT c.brand_key, product_count, avg_rating, post_count, avg_sentiment FROM c JOIN s USING (brand_key)
