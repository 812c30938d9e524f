-- Per brand key and language over distinct records: posts and mean sentiment.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1)
SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, lang, count(*) AS post_count,
       avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment
FROM d GROUP BY ALL
