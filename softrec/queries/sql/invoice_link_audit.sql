SELECT CASE WHEN user_id IS NULL THEN 'missing' WHEN user_id IN (FROM known_users) THEN 'known'
            ELSE 'unknown' END AS user_status,
       CASE WHEN product_id IS NULL THEN 'missing'
            WHEN product_id IN (SELECT product_id FROM clean_products) THEN 'known'
            WHEN product_id IN (SELECT product_id FROM products) THEN 'dropped' ELSE 'unknown' END AS product_status,
       count(*) AS n_lines, count(*) - count(paid) AS n_unpriced,
       count(DISTINCT user_id) AS n_users, count(DISTINCT product_id) AS n_products
FROM dated_invoices
GROUP BY 1, 2
