SELECT cluster_id, (row_number() OVER (PARTITION BY cluster_id ORDER BY n_buyers DESC, product_id))::INTEGER AS rank,
       product_id, n_buyers, n_lines
FROM product_sales
QUALIFY rank <= 10
