-- Five best-rated oud products with more than 50 votes.
SELECT product_id, perfume_name, brand, CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating, rating_count AS votes
FROM perfumes
WHERE (contains(lower(main_accords), 'oud') OR contains(lower(perfume_name), 'oud')) AND rating_count > 50
ORDER BY rating DESC NULLS LAST, product_id
LIMIT 5
