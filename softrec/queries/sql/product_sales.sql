SELECT product_id, primary_cluster AS cluster_id, count(DISTINCT user_id) AS n_buyers,
       count(invoices.product_id) AS n_lines
FROM product_memberships LEFT JOIN invoices USING (product_id)
GROUP BY ALL
