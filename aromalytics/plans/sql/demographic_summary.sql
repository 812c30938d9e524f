-- User counts by country and age band, groups under 5 users suppressed.
SELECT coalesce(upper(regexp_replace(country, '^\s+|\s+$', '', 'g')), 'UNKNOWN') AS country_key, CASE WHEN age BETWEEN 13 AND 99 THEN CAST(CAST(floor(age / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS INTEGER) AS VARCHAR) ELSE 'unknown' END AS age_band, count(*) AS user_count
FROM social_users GROUP BY ALL HAVING count(*) >= 5
