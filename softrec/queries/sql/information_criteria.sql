SELECT model_name, n AS n_products,
       (k - 1 + k * d + CASE covariance_type WHEN 'full' THEN k * d * (d + 1) // 2 WHEN 'tied' THEN d * (d + 1) // 2
                                             WHEN 'diag' THEN k * d ELSE k END)::INTEGER AS n_parameters,
       log_likelihood,
       -2 * n * log_likelihood + n_parameters * ln(n) AS bic,
       -2 * n * log_likelihood + 2 * n_parameters AS aic
FROM (SELECT model_name, count(*) AS n, avg(log_density) AS log_likelihood FROM all_memberships GROUP BY ALL)
JOIN (SELECT model_name, covariance_type, n_components AS k, len(means[1]) AS d FROM saved_models) USING (model_name)
