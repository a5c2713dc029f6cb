SELECT request_id, request.user_id,
       coalesce(list(product_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS product_ids,
       max(final_score) FILTER (rank = 1) AS top_score,
       (SELECT round(bic, 2) FROM information_criteria WHERE model_name = 'full_5') AS bic
FROM validate_requests AS request LEFT JOIN recommend_requests_job USING (request_id)
WHERE error IS NULL
GROUP BY 1, 2
