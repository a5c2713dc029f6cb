FROM known_users UNION SELECT user_id FROM invoices WHERE user_id IS NOT NULL
