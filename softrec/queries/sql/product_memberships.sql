WITH vectors AS (FROM encode_with_saved_encoder), chosen AS (SELECT 'full_5' AS model_name)
SELECT product_id, probs, primary_cluster, list_max(probs) AS cluster_prob, log_density
FROM ($posteriors)
