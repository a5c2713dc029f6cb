WITH strategies AS (FROM resolve_strategy_weights),
settings AS (SELECT unnest([0, 30, 60, 100]) AS weight_pct),
requests AS (
    SELECT user_id, 'diverse' AS strategy, weight_pct, weight_pct / 100 AS diversity_weight FROM known_users, settings),
scored AS (SELECT *, [user_id, weight_pct::VARCHAR] AS list_key, product_id AS tie_key FROM ($candidates)),
listed AS (FROM ($ranked) JOIN user_preferred_clusters USING (user_id) WHERE rank <= 10)
SELECT weight_pct, count(rank) AS n_rows, count(DISTINCT product_id) AS n_products, avg(final_score) AS mean_score,
       avg(newness) AS mean_newness, avg((primary_cluster <> preferred_cluster)::DOUBLE) AS outside_share
FROM settings LEFT JOIN listed USING (weight_pct)
GROUP BY weight_pct
