WITH engineered AS (FROM engineer_product_features), encoder AS (FROM saved_encoder)
FROM ($feature_vectors)
