WITH engineered AS (FROM engineer_product_features), encoder AS (FROM fit_encoder)
SELECT engineered.*, features
FROM engineered JOIN ($feature_vectors) USING (product_id)
