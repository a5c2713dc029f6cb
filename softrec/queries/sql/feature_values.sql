-- The rows of engineered in long form: a number and an empty label, or a label and no number.
SELECT product_id,
       unnest(range(9)) AS place,
       unnest(['price', 'rating', 'popularity', 'discount_pct', 'value_score', 'popularity_weighted_rating',
               'normalized_price', 'category', 'price_bucket']) AS feature,
       unnest([price, rating, popularity, discount_pct, value_score, popularity_weighted_rating,
               normalized_price]) AS value,
       unnest(['', '', '', '', '', '', '', category, price_bucket]) AS label
FROM engineered
