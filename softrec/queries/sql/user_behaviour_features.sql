WITH spend AS (
    SELECT user_id, map(list(category ORDER BY category), list(amount ORDER BY category)) AS category_spend
    FROM (SELECT user_id, category, sum(paid) AS amount
          FROM dated_invoices JOIN clean_products USING (product_id) WHERE paid IS NOT NULL GROUP BY ALL)
    GROUP BY user_id),
totals AS (
    SELECT user_id, count(DISTINCT invoice_id) AS n_invoices,
           ((SELECT max(purchase_day) FROM dated_invoices) - max(purchase_day))::INTEGER AS recency_days,
           coalesce(sum(paid), 0) AS total_spend
    FROM known_users LEFT JOIN dated_invoices USING (user_id)
    GROUP BY user_id)
SELECT totals.*, coalesce(category_spend, map()) AS category_spend
FROM totals LEFT JOIN spend USING (user_id)
