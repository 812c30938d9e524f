WITH corrected AS (
    SELECT * FROM product_sales
    QUALIFY row_number() OVER (PARTITION BY product_id, week_start ORDER BY reported_at DESC, sale_id DESC) = 1),
sold AS (
    SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, units_sold, price * units_sold AS amount,
           week_start > (SELECT max(week_start) FROM product_sales) - INTERVAL 91 DAY AS is_recent,
           week_start > (SELECT max(week_start) FROM product_sales) - INTERVAL 182 DAY AS is_late
    FROM corrected JOIN perfumes USING (product_id)
    WHERE brand IS NOT NULL AND price > 0 AND isfinite(price) AND units_sold > 0),
sales AS (
    SELECT brand_key, sum(units_sold)::BIGINT AS units_sold, sum(amount) AS revenue,
           coalesce(sum(amount) FILTER (WHERE is_recent), 0) AS recent,
           sum(amount) FILTER (WHERE is_late AND NOT is_recent) AS earlier
    FROM sold GROUP BY brand_key),
products AS (
    SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, count(*) AS product_count,
           avg(CASE WHEN isnan(rating_value) THEN NULL WHEN rating_value > 5 THEN rating_value / 2 ELSE rating_value END) AS avg_rating
    FROM perfumes WHERE brand IS NOT NULL GROUP BY ALL),
posts AS (
    SELECT lower(regexp_replace(brand, '^\s+|\s+$', '', 'g')) AS brand_key, count(*) AS post_count,
           avg(CASE WHEN NOT isnan(sentiment_score) THEN sentiment_score END) AS avg_sentiment
    FROM (SELECT DISTINCT ON (log_id) * FROM sentiment_logs) WHERE brand IS NOT NULL GROUP BY ALL)
SELECT brand_key, product_count, avg_rating, coalesce(units_sold, 0) AS units_sold, coalesce(revenue, 0) AS revenue,
       coalesce(revenue, 0) / nullif((SELECT sum(revenue) FROM sales), 0) AS revenue_share,
       recent / nullif(earlier, 0) - 1 AS revenue_growth, coalesce(post_count, 0) AS post_count, avg_sentiment
FROM products LEFT JOIN sales USING (brand_key) LEFT JOIN posts USING (brand_key)
