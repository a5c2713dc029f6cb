"""Exact top-N search that prunes query-item pairs that cannot rank in the top N."""
