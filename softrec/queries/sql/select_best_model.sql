SELECT selection_metric, model_name, n_components, covariance_type, selection_score, log_likelihood,
       lead(model_name) OVER best_first AS runner_up, lead(selection_score) OVER best_first - selection_score AS margin
FROM (SELECT *, unnest(['bic', 'aic']) AS selection_metric, unnest([bic, aic]) AS selection_score
      FROM information_criteria JOIN saved_models USING (model_name))
WINDOW best_first AS (PARTITION BY selection_metric ORDER BY selection_score, run)
QUALIFY row_number() OVER best_first = 1
