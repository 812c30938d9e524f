-- Each UTC month's ten most-mentioned brand keys over distinct records.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
m AS (SELECT CAST(date_trunc('month', CAST((posted_at AT TIME ZONE 'UTC') AS DATE)) AS DATE) AS month, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key,
             CAST(sum(coalesce(mentions, 0)) AS BIGINT) AS total_mentions
      FROM d WHERE brand IS NOT NULL GROUP BY ALL)
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY total_mentions DESC, brand_key) AS INTEGER) AS rank,
       brand_key, total_mentions
FROM m QUALIFY rank <= 10
