-- Per trend category: rows, rated rows and hits (normalised rating >= 4.2).
WITH p AS (
  SELECT CASE WHEN contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud') THEN 'oud perfume'
            WHEN contains(lower(longevity), 'eternal') OR contains(lower(longevity), 'long') THEN 'long lasting perfume'
            WHEN contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal') THEN 'natural perfume'
            ELSE 'perfume' END AS trend_category,
         CASE WHEN isnan(rating_value) THEN NULL WHEN rating_value > 5 THEN rating_value / 2
              ELSE rating_value END AS r
  FROM perfumes)
SELECT trend_category, count(*) AS product_count, count(r) AS rated_count,
       count(CASE WHEN r >= 4.2 THEN 1 END) AS success_count,
       CAST(count(CASE WHEN r >= 4.2 THEN 1 END) AS DOUBLE) / nullif(count(r), 0) AS success_share
FROM p GROUP BY trend_category ORDER BY trend_category
