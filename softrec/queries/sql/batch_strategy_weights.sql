FROM (VALUES ('balanced', 0.30, 0.15, 0.20, 0.20, 0.15, 0),
             ('popular', 0.20, 0.10, 0.35, 0.25, 0.10, 0),
             ('value', 0.20, 0.20, 0.10, 0.15, 0.35, 0),
             ('diverse', 0.15, 0.10, 0.10, 0.15, 0.10, 0))
    AS weights(strategy, cluster_probability_score, price_similarity_score, popularity_score, rating_score,
               discount_score, diversity_score)
