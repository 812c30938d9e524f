-- Per brand key and UTC posting day over distinct records: posts and mentions.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1)
SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, CAST((posted_at AT TIME ZONE 'UTC') AS DATE) AS post_date, count(*) AS post_count,
       CAST(sum(mentions) AS BIGINT) AS total_mentions
FROM d GROUP BY ALL
