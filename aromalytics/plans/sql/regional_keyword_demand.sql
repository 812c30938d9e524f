-- Per region of '<term> perfume <region>' keywords: rows, keywords, mean demand and growth, top keyword.
WITH k AS (
  SELECT lower(regexp_replace(keyword_term, '^\s+|\s+$', '', 'g')) AS keyword_key,
         CASE WHEN isnan(mean_demand) THEN NULL ELSE mean_demand END AS mean_demand,
         CASE WHEN isnan(growth_rate) THEN NULL ELSE growth_rate END AS growth_rate
  FROM trend_features),
r AS (SELECT *, regexp_extract(keyword_key, '^(.+?) perfume (.+)$', 2) AS region FROM k
      WHERE regexp_matches(keyword_key, '^(.+?) perfume (.+)$'))
SELECT region, count(*) AS keyword_rows, count(DISTINCT keyword_key) AS keyword_count,
       avg(mean_demand) AS avg_demand, avg(growth_rate) AS avg_growth,
       arg_min(keyword_key, (mean_demand IS NULL, -mean_demand, keyword_key)) AS top_keyword
FROM r GROUP BY region
