SELECT feature, label,
       CASE WHEN slot IS NULL THEN 'new' WHEN place IS NULL THEN 'gone' ELSE 'kept' END AS status,
       coalesce(n_products, 0) AS n_products,
       (today.center - saved.center) / saved.spread AS mean_shift,
       today.spread / saved.spread AS spread_ratio
FROM feature_statistics AS today FULL JOIN saved_encoder AS saved USING (feature, label)
