-- Typed scraper output: product from the URL, UTC time, plain-decimal rating, digit votes, validity.
WITH o AS (SELECT *,
         TRY_CAST(nullif(regexp_extract(source_url, '([0-9]+)\.html', 1), '') AS BIGINT) AS product_id,
         CASE WHEN regexp_matches(scraped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') END AS observed_at,
         CASE WHEN regexp_matches(regexp_replace(current_rating, '^\s+|\s+$', '', 'g'), '^[0-9]+(\.[0-9]+)?$')
              THEN CAST(regexp_replace(current_rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
         CASE WHEN regexp_matches(total_votes, '^([0-9]+|[0-9]{1,3}(,[0-9]{3})+)$')
              THEN TRY_CAST(replace(total_votes, ',', '') AS BIGINT) END AS votes
  FROM rating_observations)
SELECT source_url, product_id, observed_at, rating, votes,
       product_id IS NOT NULL AND observed_at IS NOT NULL AND rating IS NOT NULL AS is_valid
FROM o
