-- Per brand and platform key over distinct records: posts, mentions and shares within the brand.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
c AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key,
             lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) AS platform_key,
             count(*) AS post_count, CAST(sum(mentions) AS BIGINT) AS total_mentions
      FROM d GROUP BY ALL)
SELECT brand_key, platform_key, post_count, total_mentions,
       post_count / sum(post_count) OVER (PARTITION BY brand_key) AS post_share,
       total_mentions / nullif(CAST(sum(total_mentions) OVER (PARTITION BY brand_key) AS DOUBLE), 0) AS mention_share
FROM c
