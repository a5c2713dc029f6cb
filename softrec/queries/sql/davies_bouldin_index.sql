WITH points AS (FROM encode_with_saved_encoder JOIN product_memberships USING (product_id)),
centroids AS (
    SELECT primary_cluster, list(mean ORDER BY slot) AS centroid
    FROM (SELECT primary_cluster, slot, avg(x) AS mean
          FROM (SELECT primary_cluster, generate_subscripts(features, 1) AS slot, unnest(features) AS x FROM points)
          GROUP BY ALL)
    GROUP BY ALL),
clusters AS (
    SELECT primary_cluster, centroid, avg(list_distance(features, centroid)) AS spread
    FROM points JOIN centroids USING (primary_cluster)
    GROUP BY ALL),
worst AS (
    SELECT max(coalesce((a.spread + b.spread) / nullif(list_distance(a.centroid, b.centroid), 0), 0))
           FILTER (a.primary_cluster <> b.primary_cluster) AS ratio
    FROM clusters AS a, clusters AS b
    GROUP BY a.primary_cluster)
SELECT count(*)::INTEGER AS n_clusters, coalesce(avg(ratio), 'infinity') AS davies_bouldin_index
FROM worst
