WITH dated AS (
    SELECT *,
           if(regexp_full_match(created_at, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
              AND created_at >= '0001', epoch(try_cast(created_at AS TIMESTAMP)), NULL) AS created
    FROM clean_products)
SELECT product_id,
       coalesce((popularity - min(popularity) OVER ()) / nullif(max(popularity) OVER () - min(popularity) OVER (), 0),
                1) AS popularity_score,
       coalesce((rating - min(rating) OVER ()) / nullif(max(rating) OVER () - min(rating) OVER (), 0),
                1) AS rating_score,
       coalesce((discount_pct - min(discount_pct) OVER ())
                / nullif(max(discount_pct) OVER () - min(discount_pct) OVER (), 0), 1) AS discount_score,
       CASE WHEN min(created) OVER () = max(created) OVER () THEN 1
            ELSE coalesce((created - min(created) OVER ()) / (max(created) OVER () - min(created) OVER ()), 0)
       END AS newness
FROM dated
