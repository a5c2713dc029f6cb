WITH requests AS (SELECT user_id, 0.3::DOUBLE AS diversity_weight FROM invoices)
SELECT user_id, product_id, cluster_probability_score, price_similarity_score, popularity_score, rating_score,
       discount_score, diversity_score
FROM ($all_pair_scores) SEMI JOIN invoices USING (user_id, product_id)
