-- One row per log_id: the earliest-ingested copy.
SELECT log_id, brand, platform, sentiment_score, mentions, user_id, posted_at, ingested_at, post_text, lang
FROM sentiment_logs
QUALIFY row_number() OVER (PARTITION BY log_id ORDER BY ingested_at) = 1
