SELECT product_id, cluster_id, count(rank) AS n_recommended, min(rank) AS best_rank, avg(rank) AS mean_rank, n_buyers
FROM product_sales LEFT JOIN recommend_balanced USING (product_id)
GROUP BY ALL
