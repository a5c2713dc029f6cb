SELECT *, 'unchanged' AS origin, NULL::BIGINT AS change_id
FROM products ANTI JOIN latest_changes USING (product_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, deleted),
       if(product_id IN (SELECT product_id FROM products), 'updated', 'inserted') AS origin
FROM latest_changes
WHERE NOT deleted
