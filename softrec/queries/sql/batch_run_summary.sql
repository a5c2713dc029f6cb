SELECT count(*) AS total_rows, count(DISTINCT user_id) AS n_users, total_rows / greatest(n_users, 1) AS mean_per_user,
       (SELECT count(*) FROM known_users) - count(*) FILTER (rank = 10) AS n_short,
       count(DISTINCT product_id) AS n_products, avg(final_score) AS mean_score
FROM recommend_all_users_job
