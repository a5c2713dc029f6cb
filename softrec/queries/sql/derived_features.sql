-- The engineered columns of the rows of cleaned, with the price range of the catalogue.
SELECT product_id, category, price, rating, popularity, discount_pct,
       rating / (price + 1e-9) AS value_score,
       rating * ln(1 + greatest(popularity, 0)) AS popularity_weighted_rating,
       CASE WHEN price < 50 THEN 'budget' WHEN price < 150 THEN 'economy' WHEN price < 300 THEN 'mid'
            WHEN price < 500 THEN 'premium' WHEN price < 99999 THEN 'luxury' ELSE 'nan' END AS price_bucket,
       (price - low) / (high - low + 1e-9) AS normalized_price
FROM cleaned, (SELECT min(price) AS low, max(price) AS high FROM clean_products)
