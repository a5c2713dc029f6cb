SELECT user_id, n_lines, n_products, user_vec, n_prices, mean_price, std_price
FROM (SELECT user_id, count(*) AS n_lines FROM invoices GROUP BY user_id)
JOIN user_cluster_vectors USING (user_id) JOIN user_price_stats USING (user_id)
