-- Log rows scoring above 0.8, copies kept, by mentions descending.
SELECT brand, platform, mentions, sentiment_score
FROM sentiment_logs
WHERE sentiment_score > 0.8 AND NOT isnan(sentiment_score)
ORDER BY mentions DESC NULLS LAST
