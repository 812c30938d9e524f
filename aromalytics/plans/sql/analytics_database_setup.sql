-- The stored objects and their rows; the view has one row per catalogue row.
SELECT 'perfumes' AS object_name, 'table' AS object_type, count(*) AS row_count FROM perfumes
UNION ALL SELECT 'trend_features', 'table', count(*) FROM trend_features
UNION ALL SELECT 'v_perfume_market_trends', 'view', count(*) FROM perfumes
