SELECT (row_number() OVER (ORDER BY place, label) - 1)::INTEGER AS slot, feature, label,
       coalesce(center, 0) AS center, coalesce(spread, 1) AS spread
FROM feature_statistics
