-- Per product, the five products of other brands with the most similar accords, by comparing all pairs.
WITH products AS (
    SELECT product_id, lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, rating_count,
           list_distinct(list_filter(list_transform(string_split(main_accords, ','),
                                                    lambda a: lower(regexp_replace(a, '^\s+|\s+$', '', 'g'))),
                                     lambda a: a <> '')) AS accords
    FROM perfumes WHERE brand IS NOT NULL),
pairs AS (
    SELECT a.product_id, b.product_id AS alternative_id, b.rating_count,
           len(list_intersect(a.accords, b.accords)) AS shared, len(a.accords) + len(b.accords) AS total
    FROM products a JOIN products b ON a.brand_key <> b.brand_key AND list_has_any(a.accords, b.accords))
SELECT product_id, CAST(row_number() OVER best AS INTEGER) AS rank, alternative_id, shared / (total - shared) AS similarity
FROM pairs
WINDOW best AS (PARTITION BY product_id
                ORDER BY shared / (total - shared) DESC, rating_count DESC NULLS LAST, alternative_id)
QUALIFY rank <= 5
