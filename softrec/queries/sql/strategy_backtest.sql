WITH history AS (SELECT * EXCLUDE (purchase_day, paid) FROM dated_invoices WHERE purchase_day < DATE '2025-11-01'),
targets AS (
    SELECT DISTINCT user_id, product_id
    FROM dated_invoices SEMI JOIN known_users USING (user_id) SEMI JOIN clean_products USING (product_id)
    ANTI JOIN history USING (user_id, product_id)
    WHERE purchase_day >= DATE '2025-11-01'),
lists AS (WITH invoices AS (FROM history) FROM ($recommend_all_strategies)),
per_user AS (
    SELECT strategy, user_id, count(*) AS n_targets, count(rank) AS hits, min(rank) AS first_hit
    FROM (SELECT targets.*, strategy FROM resolve_strategy_weights, targets)
    LEFT JOIN lists USING (strategy, user_id, product_id)
    GROUP BY ALL)
SELECT strategy, count(user_id) AS n_users, coalesce(sum(hits), 0)::BIGINT AS n_hits, count(first_hit) AS n_users_hit,
       avg(hits / n_targets) AS mean_recall,
       avg(coalesce(1 / first_hit, 0)) FILTER (user_id IS NOT NULL) AS mean_reciprocal_rank
FROM resolve_strategy_weights LEFT JOIN per_user USING (strategy)
GROUP BY strategy
