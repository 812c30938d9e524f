-- Across brand keys with both means: count and Pearson correlation of mean rating and mean sentiment.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
c AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key,
             avg(CASE WHEN isnan(rating_value) THEN NULL WHEN rating_value > 5 THEN rating_value / 2
                      ELSE rating_value END) AS avg_rating
      FROM perfumes WHERE brand IS NOT NULL GROUP BY ALL),
s AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment
      FROM d WHERE brand IS NOT NULL GROUP BY ALL),
b AS (SELECT avg_rating AS x, avg_sentiment AS y FROM c JOIN s USING (brand_key)
      WHERE avg_rating IS NOT NULL AND avg_sentiment IS NOT NULL)
SELECT count(*) AS brand_count,
       CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM b
