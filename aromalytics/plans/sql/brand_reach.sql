-- Per brand key: distinct posting users and distinct posts.
SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, count(DISTINCT user_id) AS reach, count(DISTINCT log_id) AS post_count
FROM sentiment_logs WHERE brand IS NOT NULL GROUP BY ALL
