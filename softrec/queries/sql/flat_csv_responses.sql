SELECT request_id, user_id, rank, product_id, round(final_score, 6) AS score, category,
       array_to_string(reasons, ' | ') AS reasons
FROM recommend_requests_job JOIN clean_products USING (product_id)
