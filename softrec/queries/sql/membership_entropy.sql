SELECT round(avg(entropy), 4) AS mean_entropy, round(median(entropy), 4) AS median_entropy,
       round(stddev_pop(entropy), 4) AS std_entropy, round(ln(max(k)), 4) AS max_possible
FROM (SELECT -list_sum([p * ln(p) FOR p IN probs IF p > 0]) AS entropy, len(probs) AS k FROM product_memberships)
