-- Per trimmed, lower-cased keyword: rows, mean demand, and products whose name or accords contain it.
WITH k AS (SELECT lower(regexp_replace(keyword_term, '^\s+|\s+$', '', 'g')) AS keyword_key,
                  CASE WHEN isnan(mean_demand) THEN NULL ELSE mean_demand END AS mean_demand
           FROM trend_features),
pk AS (SELECT keyword_key, count(*) AS keyword_rows, avg(mean_demand) AS avg_demand
       FROM k WHERE keyword_key IS NOT NULL AND keyword_key <> '' GROUP BY keyword_key),
m AS (SELECT pk.keyword_key,
             coalesce(contains(lower(p.perfume_name), pk.keyword_key), false) AS in_name,
             coalesce(contains(lower(p.main_accords), pk.keyword_key), false) AS in_accords
      FROM pk, perfumes p)
SELECT pk.keyword_key, pk.keyword_rows, pk.avg_demand,
       coalesce(c.product_count, 0) AS product_count, coalesce(c.name_match_count, 0) AS name_match_count,
       coalesce(c.accord_match_count, 0) AS accord_match_count
FROM pk LEFT JOIN (
  SELECT keyword_key, count(*) AS product_count, count(CASE WHEN in_name THEN 1 END) AS name_match_count,
         count(CASE WHEN in_accords THEN 1 END) AS accord_match_count
  FROM m WHERE in_name OR in_accords GROUP BY keyword_key) c ON c.keyword_key = pk.keyword_key
