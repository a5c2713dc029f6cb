SELECT user_id, count(paid) AS n_prices, avg(paid) AS mean_price,
       if(count(paid) > 0, greatest(coalesce(stddev_samp(paid), 1), 1), NULL) AS std_price
FROM all_users LEFT JOIN dated_invoices USING (user_id)
GROUP BY user_id
