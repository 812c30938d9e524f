-- Page 2 of 10 products of the whole list, as one envelope row.
SELECT CAST(2 AS INTEGER) AS page, CAST(10 AS INTEGER) AS "limit", CAST(count(*) AS INTEGER) AS count,
       coalesce(list({'product_id': product_id, 'brand': brand, 'perfume_name': perfume_name,
                      'rating_value': rating_value} ORDER BY product_id), []) AS data
FROM (SELECT product_id, brand, perfume_name, CASE WHEN isnan(rating_value) THEN NULL ELSE rating_value END AS rating_value
      FROM perfumes ORDER BY product_id LIMIT 10 OFFSET 10)
