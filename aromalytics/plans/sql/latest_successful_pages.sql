-- Per URL without query string: latest successful fetch (ties: higher page id) and fetch count.
SELECT regexp_replace(url, '\?.*$', '') AS url_key, arg_max(page_id, (fetched_at, page_id)) AS page_id,
       max(fetched_at) AS fetched_at, count(*) AS fetch_count
FROM product_pages WHERE status_code = 200 GROUP BY ALL
