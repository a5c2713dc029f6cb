SELECT user_id, list(cluster_id ORDER BY affinity DESC, cluster_id DESC) AS preferred_clusters,
       list(round(affinity, 4) ORDER BY affinity DESC) AS cluster_probabilities,
       first(cluster_id ORDER BY affinity DESC, cluster_id) AS preferred_cluster
FROM (SELECT user_id, (generate_subscripts(user_vec, 1) - 1)::INTEGER AS cluster_id,
             unnest([if(x < 1e-300, 0, x) FOR x IN user_vec]) AS affinity
      FROM user_cluster_vectors)
GROUP BY user_id
