WITH listed AS (
    SELECT NULL AS brand_filter, product_id FROM perfumes
    UNION ALL
    SELECT lower(brand), product_id FROM perfumes WHERE brand <> ''),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY brand_filter ORDER BY product_id) - 1 AS place FROM listed)
SELECT brand_filter, place // 10 + 1 AS page, min(product_id) AS first_product_id, max(product_id) AS last_product_id,
       count(*)::INT AS product_count
FROM placed GROUP BY ALL
