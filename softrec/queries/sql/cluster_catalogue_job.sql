SELECT clean_products.*, value_score, popularity_weighted_rating, price_bucket, normalized_price, primary_cluster,
       probs[1] AS cluster_0_prob, probs[2] AS cluster_1_prob, probs[3] AS cluster_2_prob,
       probs[4] AS cluster_3_prob, probs[5] AS cluster_4_prob
FROM clean_products JOIN engineer_product_features USING (product_id) JOIN product_memberships USING (product_id)
