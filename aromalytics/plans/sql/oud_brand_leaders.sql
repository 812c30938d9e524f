-- Five brands (grouped ignoring case) with the most oud products.
SELECT min(brand) AS brand, count(*) AS oud_perfume_count
FROM perfumes
WHERE contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud')
GROUP BY lower(brand)
ORDER BY oud_perfume_count DESC, lower(brand) ASC NULLS LAST
LIMIT 5
