WITH raw AS (FROM latest_changes WHERE NOT deleted),
cleaned AS (FROM ($filled_products) WHERE price > 0),
engineered AS (FROM ($derived_features)),
encoder AS (FROM saved_encoder),
vectors AS (FROM ($feature_vectors)),
chosen AS (SELECT 'full_5' AS model_name)
SELECT product_id, change_id, price_bucket, primary_cluster, list_max(probs) AS cluster_prob, log_density
FROM ($posteriors) JOIN engineered USING (product_id) JOIN raw USING (product_id)
