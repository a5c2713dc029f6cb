-- The vectors of the rows of engineered under the slots of encoder.
SELECT product_id,
       list(coalesce((value - center) / spread, (v.label = e.label)::DOUBLE) ORDER BY slot) AS features,
       NOT bool_or(feature = 'category' AND v.label = e.label) AS unseen_category,
       NOT bool_or(feature = 'price_bucket' AND v.label = e.label) AS unseen_bucket
FROM ($feature_values) AS v JOIN encoder AS e USING (feature)
GROUP BY product_id
