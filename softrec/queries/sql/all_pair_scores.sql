-- The six scores of every catalogue product for each user_id and diversity_weight of requests.
WITH pairs AS (
    SELECT user_id, diversity_weight, product.*,
           coalesce(user_vec, [1 / len(probs) FOR p IN probs]) AS v,
           list_dot_product(probs, v) AS affinity,
           (1 - diversity_weight) * (1 - v[primary_cluster + 1]) + diversity_weight * newness AS raw,
           coalesce(exp(-0.5 * ((price - mean_price) / std_price) ** 2), 0.5) AS price_similarity_score
    FROM (SELECT DISTINCT user_id, diversity_weight FROM requests)
    LEFT JOIN user_cluster_vectors USING (user_id) LEFT JOIN user_price_stats USING (user_id),
         (SELECT * EXCLUDE (product_name, created_at) FROM clustered_catalogue) AS product)
SELECT * EXCLUDE (probs, v, affinity, raw),
       affinity / (max(affinity) OVER catalogue + 1e-9) AS cluster_probability_score,
       raw / (max(raw) OVER catalogue + 1e-9) AS diversity_score
FROM pairs
WINDOW catalogue AS (PARTITION BY user_id, diversity_weight)
