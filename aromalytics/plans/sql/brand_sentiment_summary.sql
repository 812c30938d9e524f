-- Per brand and platform key over distinct records: posts, mentions, mean and weighted sentiment.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
s AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, lower(regexp_replace(platform, '^\s+|\s+$', '', 'g')) AS platform_key, mentions,
             CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END AS score FROM d)
SELECT brand_key, platform_key, count(*) AS post_count, CAST(sum(mentions) AS BIGINT) AS total_mentions,
       avg(score) AS avg_sentiment,
       sum(CASE WHEN score IS NOT NULL AND mentions > 0 THEN score * mentions END)
         / sum(CASE WHEN score IS NOT NULL AND mentions > 0 THEN mentions END) AS weighted_sentiment
FROM s GROUP BY brand_key, platform_key
