WITH leanings AS (
    SELECT user_id, preferred_cluster AS cluster_id, user_vec[preferred_cluster + 1] AS probability
    FROM known_users JOIN user_cluster_vectors USING (user_id) JOIN user_preferred_clusters USING (user_id)),
lists AS (
    SELECT user_id, list(product_id ORDER BY n_buyers DESC, product_id)[:10] AS ids
    FROM leanings JOIN product_sales USING (cluster_id) ANTI JOIN invoices USING (user_id, product_id)
    GROUP BY user_id)
SELECT leanings.*, coalesce(ids, []) AS recommended_products
FROM leanings LEFT JOIN lists USING (user_id)
