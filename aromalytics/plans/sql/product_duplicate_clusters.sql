-- Connected components of listings linked by brand+name key or by a shared observation heading.
WITH RECURSIVE links AS (
  SELECT product_id,
         'n:' || lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) || chr(1)
              || lower(regexp_replace(perfume_name, '^\s+|\s+$', '', 'g')) AS link_key
  FROM perfumes WHERE brand IS NOT NULL AND perfume_name IS NOT NULL
  UNION
  SELECT p.product_id, 'h:' || lower(regexp_replace(o.name, '^\s+|\s+$', '', 'g')) AS link_key
  FROM rating_observations o
  JOIN perfumes p ON p.product_id = TRY_CAST(nullif(regexp_extract(o.source_url, '([0-9]+)\.html', 1), '') AS BIGINT)
  WHERE o.name <> 'Unknown'),
neighbours AS (
  SELECT DISTINCT a.product_id AS src, b.product_id AS dst
  FROM links a JOIN links b ON a.link_key = b.link_key),
reach(product_id, other) AS (
  SELECT product_id, product_id FROM perfumes
  UNION
  SELECT r.product_id, n.dst FROM reach r JOIN neighbours n ON n.src = r.other),
clusters AS (SELECT product_id, min(other) AS cluster_id FROM reach GROUP BY product_id)
SELECT product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters
