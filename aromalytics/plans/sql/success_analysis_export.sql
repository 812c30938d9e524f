-- Exported feature table (same rows as the feature job); the importance table is checked by its own job.
WITH k AS (
  SELECT *, CAST(regexp_replace(rating_raw, '^\s+|\s+$', '', 'g') AS DOUBLE) AS r
  FROM product_features
  WHERE regexp_matches(rating_raw, '^\s*[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')),
c AS (SELECT *, CASE WHEN r > 5 THEN r / 2 ELSE r END AS rating_clean FROM k)
SELECT product_id, rating_clean, CAST(rating_clean >= 4.2 AS INTEGER) AS is_success,
       CAST(coalesce(contains(lower(main_accords), 'oud'), false) AS INTEGER) AS is_oud,
       CAST(coalesce(contains(lower(main_accords), 'green') OR contains(lower(main_accords), 'herbal'), false)
            AS INTEGER) AS is_natural,
       CASE lower(longevity) WHEN 'weak' THEN 1 WHEN 'intimate' THEN 1 WHEN 'moderate' THEN 2
            WHEN 'strong' THEN 3 WHEN 'long lasting' THEN 3 WHEN 'eternal' THEN 4
            WHEN 'very long lasting' THEN 4 ELSE 2 END AS longevity_score,
       coalesce(universal_influencer_score, avg(universal_influencer_score) OVER ()) AS universal_influencer_score,
       coalesce(overall_purchase_intent_score, avg(overall_purchase_intent_score) OVER ())
         AS overall_purchase_intent_score
FROM c
