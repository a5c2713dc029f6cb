SELECT name AS column_name, median(value) FILTER (isfinite(value)) AS fill_number, NULL::VARCHAR AS fill_text,
       count(*) - count(*) FILTER (isfinite(value)) AS n_missing
FROM (SELECT unnest(['price', 'rating', 'popularity', 'discount_pct']) AS name,
             unnest([price, rating, popularity::DOUBLE, discount_pct]) AS value
      FROM products)
GROUP BY name
UNION ALL
SELECT 'category', NULL,
       coalesce((SELECT category FROM products WHERE category IS NOT NULL
                 GROUP BY category ORDER BY count(*) DESC, category LIMIT 1), 'unknown'),
       count(*) - count(category)
FROM products
