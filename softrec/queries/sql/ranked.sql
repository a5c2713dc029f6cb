-- The rows of scored with their rank within list_key. Scores within 1e-12 tie, and the smaller tie_key goes first.
SELECT *, (row_number() OVER (PARTITION BY list_key ORDER BY tie_group, tie_key))::INTEGER AS rank
FROM (SELECT *, count(*) FILTER (gap > 1e-12) OVER (PARTITION BY list_key ORDER BY final_score DESC) AS tie_group
      FROM (SELECT *, lag(final_score) OVER (PARTITION BY list_key ORDER BY final_score DESC) - final_score AS gap
            FROM scored))
