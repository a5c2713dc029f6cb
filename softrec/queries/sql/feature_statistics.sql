WITH engineered AS (FROM engineer_product_features)
SELECT place, feature, label, count(*) AS n_products, avg(value) AS center,
       if(min(value) = max(value), 1, stddev_pop(value)) AS spread
FROM ($feature_values)
GROUP BY ALL
