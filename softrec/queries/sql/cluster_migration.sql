SELECT other.model_name, served.primary_cluster AS from_cluster, other.primary_cluster AS to_cluster,
       count(*) AS n_products,
       count(*) / sum(count(*)) OVER (PARTITION BY other.model_name, served.primary_cluster) AS share
FROM all_memberships AS served JOIN all_memberships AS other USING (product_id)
WHERE served.model_name = 'full_5' AND other.model_name <> 'full_5'
GROUP BY 1, 2, 3
