-- Sentiment by poster country and age band over distinct records, groups under 5 users suppressed.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1)
SELECT coalesce(upper(regexp_replace(country, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS country_key, CASE WHEN age BETWEEN 13 AND 99 THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) ELSE 'unknown' END AS age_band, count(DISTINCT d.user_id) AS user_count,
       count(DISTINCT d.log_id) AS post_count, avg(CASE WHEN isnan(sentiment_score) THEN NULL ELSE sentiment_score END) AS avg_sentiment
FROM d JOIN social_users u ON d.user_id = u.user_id
GROUP BY ALL HAVING count(DISTINCT d.user_id) >= 5
