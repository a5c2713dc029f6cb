WITH own AS (
    SELECT primary_cluster AS cluster_id, count(*) AS size, avg(price) AS price, avg(rating) AS rating,
           avg(popularity) AS popularity, avg(discount_pct) AS discount
    FROM clustered_catalogue
    GROUP BY ALL),
overall AS (
    SELECT cluster_id::INTEGER AS cluster_id, count(*) AS n, avg(probs[cluster_id + 1]) AS membership
    FROM clustered_catalogue, range(5) AS clusters(cluster_id)
    GROUP BY ALL)
SELECT cluster_id, coalesce(own.size, 0) AS size, round(100 * coalesce(own.size, 0) / n + 1e-12, 2) AS pct_of_data,
       round(membership + 1e-12, 4) AS mean_membership_prob, round(price + 1e-12, 4) AS mean_price,
       round(rating + sign(rating) * 1e-12, 4) AS mean_rating,
       round(popularity + sign(popularity) * 1e-12, 4) AS mean_popularity,
       round(discount + sign(discount) * 1e-12, 4) AS mean_discount_pct
FROM overall LEFT JOIN own USING (cluster_id)
