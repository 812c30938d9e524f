-- Per trend category: complete (votes, rating) pairs and their Pearson correlation.
WITH p AS (
  SELECT CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category,
         CASE WHEN rating_count IS NOT NULL AND rating_value IS NOT NULL AND NOT isnan(rating_value)
              THEN CAST(rating_count AS DOUBLE) END AS x,
         CASE WHEN rating_count IS NOT NULL AND rating_value IS NOT NULL AND NOT isnan(rating_value)
              THEN rating_value END AS y
  FROM perfumes)
SELECT trend_category, count(x) AS pair_count,
       CASE WHEN count(x) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
            THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS correlation
FROM p GROUP BY trend_category ORDER BY trend_category
