SELECT purchase_day, coalesce(primary_cluster, -1) AS cluster_id, count(*) AS n_lines, coalesce(sum(paid), 0) AS revenue
FROM dated_invoices LEFT JOIN product_memberships USING (product_id)
GROUP BY ALL
