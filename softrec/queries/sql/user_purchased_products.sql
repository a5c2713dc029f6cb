SELECT user_id, product_id, count(*) AS n_lines, max(purchase_day) AS last_purchase,
       product_id IN (SELECT product_id FROM clean_products) AS in_catalogue
FROM dated_invoices
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY user_id, product_id
