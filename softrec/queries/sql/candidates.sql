-- For each row of requests, all unbought products with their final score under its strategy in strategies.
SELECT requests.*, s.* EXCLUDE (user_id, diversity_weight),
       w.cluster_probability_score * s.cluster_probability_score + w.price_similarity_score * s.price_similarity_score
       + w.popularity_score * s.popularity_score + w.rating_score * s.rating_score
       + w.discount_score * s.discount_score + w.diversity_score * s.diversity_score AS final_score
FROM requests
JOIN strategies AS w USING (strategy)
JOIN (FROM ($all_pair_scores) ANTI JOIN invoices USING (user_id, product_id)) AS s
  ON s.user_id IS NOT DISTINCT FROM requests.user_id AND s.diversity_weight = requests.diversity_weight
