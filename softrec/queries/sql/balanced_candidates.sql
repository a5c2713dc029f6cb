WITH strategies AS (FROM resolve_strategy_weights),
requests AS (SELECT user_id, 'balanced' AS strategy, 0.3::DOUBLE AS diversity_weight FROM known_users)
SELECT user_id, product_id, category, price, final_score
FROM ($candidates)
