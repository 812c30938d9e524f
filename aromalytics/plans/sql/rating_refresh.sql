-- Catalogue rows with rating and votes from each product's latest valid observation.
WITH o AS (SELECT *,
         TRY_CAST(nullif(regexp_extract(source_url, '([0-9]+)\.html', 1), '') AS BIGINT) AS product_id,
         CASE WHEN regexp_matches(scraped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') END AS observed_at,
         CASE WHEN regexp_matches(regexp_replace(current_rating, '^\s+|\s+$', '', 'g'), '^[0-9]+(\.[0-9]+)?$')
              THEN CAST(regexp_replace(current_rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
         CASE WHEN regexp_matches(total_votes, '^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$')
              THEN TRY_CAST(replace(total_votes, ',', '') AS BIGINT) END AS votes
  FROM rating_observations),
b AS (SELECT product_id, rating, votes, observed_at FROM o
      WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND rating IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY product_id
                                 ORDER BY observed_at DESC, rating DESC, coalesce(votes, -1) DESC) = 1)
SELECT p.product_id, p.brand, p.perfume_name,
       coalesce(b.rating, CASE WHEN isnan(p.rating_value) THEN NULL ELSE p.rating_value END) AS rating_value,
       coalesce(CASE WHEN b.votes > 0 THEN b.votes END, p.rating_count) AS rating_count,
       b.observed_at
FROM perfumes p LEFT JOIN b ON p.product_id = b.product_id
