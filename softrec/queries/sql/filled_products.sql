-- The rows of raw, with the fill values of the product table.
SELECT raw.* REPLACE (
    coalesce(raw.category, fill.category) AS category,
    if(isfinite(raw.price), raw.price, fill.price) AS price,
    if(isfinite(raw.rating), raw.rating, fill.rating) AS rating,
    if(isfinite(raw.popularity::DOUBLE), raw.popularity, fill.popularity) AS popularity,
    if(isfinite(raw.discount_pct), raw.discount_pct, fill.discount_pct) AS discount_pct)
FROM raw,
     (SELECT max(fill_text) AS category,
             max(fill_number) FILTER (column_name = 'price') AS price,
             max(fill_number) FILTER (column_name = 'rating') AS rating,
             max(fill_number) FILTER (column_name = 'popularity') AS popularity,
             max(fill_number) FILTER (column_name = 'discount_pct') AS discount_pct
      FROM imputation_values) AS fill
