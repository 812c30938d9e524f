-- Per product over distinct valid observations: first and latest 0-5 rating, change and days between.
WITH o AS (
  SELECT TRY_CAST(nullif(regexp_extract(source_url, '([0-9]+)\.html', 1), '') AS BIGINT) AS product_id,
         CASE WHEN regexp_matches(scraped_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN try_strptime(scraped_at, '%Y-%m-%d %H:%M:%S') END AS observed_at,
         CASE WHEN regexp_matches(regexp_replace(current_rating, '^\s+|\s+$', '', 'g'), '^[0-9]+(\.[0-9]+)?$')
              THEN CAST(regexp_replace(current_rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating
  FROM (SELECT DISTINCT * FROM rating_observations)),
v AS (SELECT product_id, observed_at, CASE WHEN rating > 5 THEN rating / 2 ELSE rating END AS r
      FROM o WHERE product_id IS NOT NULL AND observed_at IS NOT NULL AND rating IS NOT NULL)
SELECT product_id, count(*) AS observation_count,
       min(observed_at) AS first_observed_at, arg_min(r, (observed_at, r)) AS first_rating,
       max(observed_at) AS last_observed_at, arg_max(r, (observed_at, r)) AS last_rating,
       arg_max(r, (observed_at, r)) - arg_min(r, (observed_at, r)) AS rating_change,
       CAST(date_diff('day', CAST(min(observed_at) AS DATE), CAST(max(observed_at) AS DATE)) AS INTEGER) AS days_between
FROM v GROUP BY product_id
