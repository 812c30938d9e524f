WITH bands AS (
    SELECT coalesce(upper(regexp_replace(country, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS country_key,
           CASE WHEN age BETWEEN 13 AND 99 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) ELSE 'unknown' END AS age_band,
           count(*) AS n
    FROM social_users GROUP BY ALL),
countries AS (
    SELECT country_key, sum(n)::BIGINT AS total, min(n) FILTER (WHERE n >= 5) AS lowest_shown,
           sum(n) >= 5 AND count(DISTINCT n) FILTER (WHERE n < 5) = 1 AS follows
    FROM bands GROUP BY country_key)
SELECT country_key, age_band, CASE WHEN n >= 5 AND NOT (follows AND n = lowest_shown) THEN n END AS user_count
FROM bands JOIN countries USING (country_key)
UNION ALL
SELECT country_key, 'all', CASE WHEN total >= 5 AND NOT (follows AND lowest_shown IS NULL) THEN total END FROM countries
