WITH built_in(strategy, built_in, cluster_probability_score, price_similarity_score, popularity_score, rating_score,
              discount_score, diversity_score) AS (
    VALUES ('balanced', true, 0.30, 0.15, 0.20, 0.20, 0.10, 0.05),
           ('popular', true, 0.20, 0.10, 0.35, 0.25, 0.05, 0.05),
           ('value', true, 0.20, 0.20, 0.10, 0.15, 0.30, 0.05),
           ('new', true, 0.20, 0.15, 0.10, 0.15, 0.10, 0.30),
           ('diverse', true, 0.15, 0.10, 0.10, 0.15, 0.10, 0.40))
SELECT *, cluster_probability_score + price_similarity_score + popularity_score + rating_score + discount_score
          + diversity_score AS weight_sum
FROM (FROM built_in
      UNION ALL
      SELECT strategy, false,
             sum(if(component = 'cluster_probability_score', weight, 0)),
             sum(if(component = 'price_similarity_score', weight, 0)),
             sum(if(component = 'popularity_score', weight, 0)), sum(if(component = 'rating_score', weight, 0)),
             sum(if(component = 'discount_score', weight, 0)), sum(if(component = 'diversity_score', weight, 0))
      FROM custom_strategies ANTI JOIN built_in USING (strategy)
      GROUP BY strategy)
