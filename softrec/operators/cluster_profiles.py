"""Cluster profiling: summary statistics, top categories, membership entropy and buyer reach."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from softrec.functions.columns import alias_columns
from softrec.functions.dates import strict_date
from softrec.functions.numbers import round_half_away
from softrec.functions.vectors import array_to_columns, sum_columns
from softrec.operators.catalogue import Catalogue
from softrec.operators.cleaning import NUMERIC_COLUMNS
from softrec.operators.medians import compute_exact_medians

# HyperLogLog (HLL) sketches with 2 ** 15 registers have a standard error of 0.6%.
_SKETCH_BITS = 15


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Compute size, share, mean membership and means over assigned products for each cluster, including empty ones."""
    memberships = clustered.select(
        "primary_cluster",
        *NUMERIC_COLUMNS,
        F.posexplode_outer("probs").alias("cluster_id", "membership"),
    )
    is_primary = F.col("primary_cluster") == F.col("cluster_id")
    return memberships.groupBy("cluster_id").agg(
        F.count_if(is_primary).alias("size"),
        round_half_away(100 * F.count_if(is_primary) / F.count("*"), 2).alias(
            "pct_of_data"
        ),
        round_half_away(F.avg("membership"), 4).alias("mean_membership_prob"),
        *(
            round_half_away(F.avg(F.when(is_primary, F.col(name))), 4).alias(
                f"mean_{name}"
            )
            for name in NUMERIC_COLUMNS
        ),
    )


def top_categories(clustered: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each cluster's most frequent categories, breaking ties by name in ascending order."""
    counts = clustered.groupBy(
        F.col("primary_cluster").alias("cluster_id"), "category"
    ).count()
    rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy(F.desc("count"), "category")
    )
    ranked = counts.select(
        "cluster_id", rank.alias("rank"), "category", F.col("count").alias("n_products")
    )
    return ranked.filter(F.col("rank") <= top_n)


def summarize_entropy(clustered: DataFrame, n_clusters: int) -> DataFrame:
    """Return one row with the mean, exact median, standard deviation and theoretical maximum of membership entropy.

    The input is scanned three times, so it should be materialized first.
    """
    terms = [
        F.when(prob > 0, -prob * F.log(prob)).otherwise(0.0)
        for prob in array_to_columns("probs", n_clusters)
    ]
    entropies = clustered.select(sum_columns(terms).alias("entropy"))
    metrics = {
        "mean_entropy": F.avg("entropy"),
        "median_entropy": F.lit(
            compute_exact_medians(entropies, ["entropy"])["entropy"]
        ).cast("double"),
        "std_entropy": F.stddev_pop("entropy"),
        "max_possible": F.lit(math.log(n_clusters)),
    }
    return entropies.agg(
        *alias_columns(
            {name: round_half_away(value, 4) for name, value in metrics.items()}
        )
    )


def estimate_buyer_reach(catalogue: Catalogue, invoices: DataFrame) -> DataFrame:
    """Count invoice lines and approximate distinct buyers per cluster, for each month and overall (``all``).

    Only lines with a user ID, a valid date and a known product are counted. The invoices are scanned once to build
    an HLL sketch per cluster and month, and the monthly sketches are merged for the total.
    """
    valid_invoices = invoices.filter(
        F.col("user_id").isNotNull() & strict_date(F.col("purchase_date")).isNotNull()
    )
    lines = valid_invoices.select("user_id", "product_id", "purchase_date")
    monthly_sketches = (
        catalogue.attach(
            lines, [F.col("primary_cluster").alias("cluster_id")], like=invoices
        )
        .groupBy("cluster_id", F.substring("purchase_date", 1, 7).alias("month"))
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg(F.xxhash64("user_id"), _SKETCH_BITS).alias("buyers"),
        )
    )
    # Merging a sketch with itself switches it to an estimator that is independent of row order.
    buyer_sketch = F.hll_union_agg("buyers")
    estimate = F.hll_sketch_estimate(F.hll_union(buyer_sketch, buyer_sketch))
    return (
        monthly_sketches.withColumn("period", F.explode(F.array("month", F.lit("all"))))
        .groupBy("cluster_id", "period")
        .agg(F.sum("n_lines").alias("n_lines"), estimate.alias("buyers_estimate"))
    )
