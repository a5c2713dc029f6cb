-- The inverse and the log determinant of every saved covariance matrix, by Gauss-Jordan elimination.
WITH RECURSIVE elimination AS (
    SELECT model_name, k - 1 AS cluster_id, weights[k] AS weight, means[k] AS mean, len(mean) AS d, 0 AS p,
           0::DOUBLE AS log_det,
           list_transform(range(d * d), lambda t: CASE
               WHEN covariance_type = 'full' THEN covariances[k][t + 1]
               WHEN covariance_type = 'tied' THEN covariances[1][t + 1]
               WHEN t // d <> t % d THEN 0
               WHEN covariance_type = 'diag' THEN covariances[k][t % d + 1]
               ELSE covariances[k][1] END) AS a
    FROM (SELECT *, generate_subscripts(weights, 1) AS k FROM saved_models)
    UNION ALL
    SELECT model_name, cluster_id, weight, mean, d, p + 1, log_det + ln(a[p * d + p + 1]),
           list_transform(range(d * d), lambda t: CASE
               WHEN t = p * d + p THEN 1 / a[t + 1]
               WHEN t // d = p THEN a[t + 1] / a[p * d + p + 1]
               WHEN t % d = p THEN -a[t + 1] / a[p * d + p + 1]
               ELSE a[t + 1] - a[t // d * d + p + 1] * a[p * d + t % d + 1] / a[p * d + p + 1] END)
    FROM elimination
    WHERE p < d)
SELECT model_name, cluster_id, mean, ln(weight) - (log_det + d * ln(2 * pi())) / 2 AS log_scale,
       list_transform(range(d), lambda i: a[i * d + 1 : i * d + d]) AS inverse
FROM elimination
WHERE p = d
