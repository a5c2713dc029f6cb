SELECT request_id, user_id, least(coalesce(top_n, 10), 50) AS top_n, coalesce(known.strategy, 'balanced') AS strategy,
       asked.strategy IS NOT NULL AND known.strategy IS NULL AS strategy_replaced,
       if(isfinite(diversity_weight), diversity_weight, 0.3) AS diversity_weight,
       lower(regexp_replace(nullif(category_filter, ''), '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')) AS category_filter,
       if(NOT isnan(price_min), price_min, 0) AS price_min, if(NOT isnan(price_max), price_max, 1e6) AS price_max,
       CASE WHEN coalesce(user_id, '') = '' THEN 'missing_user' WHEN asked.top_n < 0 THEN 'negative_top_n' END AS error
FROM (SELECT DISTINCT * FROM rec_requests) AS asked
LEFT JOIN resolve_strategy_weights AS known ON asked.strategy = known.strategy
