-- Weekly (Monday, UTC) mean sentiment per brand key and its change from the week before.
WITH d AS (SELECT * FROM sentiment_logs QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1),
w AS (SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key,
             CAST(date_trunc('week', CAST((posted_at AT TIME ZONE 'UTC') AS DATE)) AS DATE) AS week_start,
             avg(sentiment_score) AS avg_sentiment
      FROM d WHERE brand IS NOT NULL AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)
      GROUP BY ALL)
SELECT w.brand_key, w.week_start, w.avg_sentiment, p.avg_sentiment AS prev_avg_sentiment,
       w.avg_sentiment - p.avg_sentiment AS change
FROM w LEFT JOIN w p ON p.brand_key = w.brand_key AND p.week_start = w.week_start - INTERVAL 7 DAY
