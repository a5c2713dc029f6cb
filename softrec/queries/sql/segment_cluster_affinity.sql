SELECT segment, cluster_id::INTEGER AS cluster_id, count(*) AS n_users, count(*) FILTER (cold_start) AS n_cold,
       count(*) FILTER (NOT cold_start AND preferred_cluster = cluster_id) AS n_preferring,
       avg(user_vec[cluster_id + 1]) FILTER (NOT cold_start) AS mean_affinity
FROM (SELECT DISTINCT user_id, segment FROM users)
JOIN user_cluster_vectors USING (user_id) JOIN user_preferred_clusters USING (user_id), range(5) AS clusters(cluster_id)
GROUP BY 1, 2
