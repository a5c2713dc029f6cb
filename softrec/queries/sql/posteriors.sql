-- The memberships of the rows of vectors under the saved models that chosen names.
WITH offsets AS (
    SELECT model_name, product_id, cluster_id, log_scale, inverse,
           list_transform(features, lambda x, i: x - mean[i]) AS delta
    FROM cluster_precisions JOIN chosen USING (model_name), vectors),
terms AS (
    SELECT model_name, product_id,
           list(log_scale - list_dot_product(delta, list_transform(inverse, lambda r: list_dot_product(r, delta))) / 2
                ORDER BY cluster_id) AS logs
    FROM offsets
    GROUP BY ALL),
scaled AS (SELECT *, list_transform(logs, lambda x: exp(x - list_max(logs))) AS shares FROM terms)
SELECT model_name, product_id, list_transform(shares, lambda x: x / list_sum(shares)) AS probs,
       list_position(logs, list_max(logs)) - 1 AS primary_cluster, list_max(logs) + ln(list_sum(shares)) AS log_density
FROM scaled
