WITH means AS (
    SELECT user_id, place, count(*) AS n, avg(p) AS mean
    FROM (SELECT user_id, generate_subscripts(probs, 1) AS place, unnest(probs) AS p
          FROM (SELECT DISTINCT user_id, product_id FROM invoices) JOIN product_memberships USING (product_id))
    GROUP BY ALL),
buyers AS (SELECT user_id, n, list(mean ORDER BY place) AS vector FROM means GROUP BY ALL)
SELECT user_id, coalesce(n, 0) AS n_products, n IS NULL AS cold_start,
       coalesce([x / (list_sum(vector) + 1e-9) FOR x IN vector], [1 / k FOR x IN range(k)]) AS user_vec
FROM all_users LEFT JOIN buyers USING (user_id),
     (SELECT n_components AS k FROM saved_models WHERE model_name = 'full_5')
