-- Per UTC fetch day and status: pages and distinct URLs.
SELECT CAST((fetched_at AT TIME ZONE 'UTC') AS DATE) AS fetch_date, status_code, count(*) AS page_count,
       count(DISTINCT url) AS url_count
FROM product_pages GROUP BY ALL
