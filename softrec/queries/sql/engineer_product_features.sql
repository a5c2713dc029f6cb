WITH cleaned AS (FROM clean_products)
FROM ($derived_features)
