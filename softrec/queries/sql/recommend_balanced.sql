WITH scored AS (SELECT *, user_id AS list_key, product_id AS tie_key FROM balanced_candidates)
SELECT user_id, rank, product_id, final_score
FROM ($ranked)
WHERE rank <= 10
