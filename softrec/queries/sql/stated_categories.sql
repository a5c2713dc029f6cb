SELECT user_id,
       lower(regexp_replace(min(nullif(preferred_category, '')), '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')) AS category_filter
FROM users
GROUP BY user_id
