SELECT primary_cluster AS cluster_id,
       (row_number() OVER (PARTITION BY primary_cluster ORDER BY count(*) DESC, category))::INTEGER AS rank,
       category, count(*) AS n_products
FROM clustered_catalogue
GROUP BY primary_cluster, category
QUALIFY rank <= 3
