-- Per brand key and UTC posting day: posts scoring above 0.8 that arrived within 48 hours of the day's end.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
c AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key,
             CAST(CAST((posted_at AT TIME ZONE 'UTC') AS DATE) AS TIMESTAMP) AS window_start, mentions,
             (ingested_at AT TIME ZONE 'UTC') AS arrived
      FROM d
      WHERE sentiment_score > 0.8 AND NOT isnan(sentiment_score) AND brand IS NOT NULL)
SELECT brand_key, window_start, window_start + INTERVAL 1 DAY AS window_end, count(*) AS post_count,
       CAST(sum(coalesce(mentions, 0)) AS BIGINT) AS total_mentions
FROM c WHERE arrived < window_start + INTERVAL 3 DAY
GROUP BY ALL
