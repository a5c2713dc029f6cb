WITH cells AS (
    SELECT stage,
           unnest(['product_id', 'product_name', 'category', 'price', 'rating', 'popularity', 'discount_pct',
                   'created_at']) AS column_name,
           unnest([product_id IS NOT NULL, product_name IS NOT NULL, category IS NOT NULL, isfinite(price),
                   isfinite(rating), isfinite(popularity), isfinite(discount_pct), created_at IS NOT NULL]) AS present
    FROM (SELECT 'before' AS stage, * FROM products UNION ALL BY NAME SELECT 'after' AS stage, * FROM clean_products))
SELECT column_name,
       count(*) FILTER (stage = 'before' AND present IS NOT TRUE) AS missing_before,
       count(*) FILTER (stage = 'after' AND present IS NOT TRUE) AS missing_after,
       count(*) FILTER (stage = 'before') AS rows_before,
       count(*) FILTER (stage = 'after') AS rows_after
FROM cells
GROUP BY column_name
