WITH raw AS (FROM products)
SELECT product_id, product_name, category, price, rating, popularity, discount_pct, created_at
FROM ($filled_products)
WHERE price > 0
