WITH strategies AS (FROM batch_strategy_weights),
requests AS (SELECT user_id, 'balanced' AS strategy, 0.3::DOUBLE AS diversity_weight FROM known_users),
scored AS (SELECT *, user_id AS list_key, product_id AS tie_key FROM ($candidates))
SELECT user_id, rank, product_id, category, round(price + 1e-12, 2) AS price,
       round(rating + sign(rating) * 1e-12, 2) AS rating,
       round(discount_pct + sign(discount_pct) * 1e-12, 2) AS discount_pct,
       round(final_score + 1e-12, 6) AS final_score, primary_cluster AS cluster_id,
       round(cluster_prob + 1e-12, 4) AS cluster_prob, preferred_cluster, strategy,
       coalesce(nullif(concat_ws(' | ',
           if(r.rating_score > 0.70, 'Highly rated', NULL),
           if(r.cluster_probability_score > 0.60, 'Matches your preference', NULL),
           if(r.popularity_score > 0.75, 'Top seller', NULL),
           if(r.discount_score > 0.70, 'Great discount', NULL),
           if(r.price_similarity_score > 0.70, 'Good price match', NULL)), ''), 'Recommended for you') AS reasons,
       round(cluster_probability_score + 1e-12, 4) AS cluster_score, round(rating_score + 1e-12, 4) AS rating_score,
       round(popularity_score + 1e-12, 4) AS popularity_score, round(discount_score + 1e-12, 4) AS discount_score,
       round(price_similarity_score + 1e-12, 4) AS price_score
FROM ($ranked) AS r JOIN user_preferred_clusters USING (user_id)
WHERE rank <= 10
