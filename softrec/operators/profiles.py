"""User profiles derived from invoices: purchase history, cluster affinities and price statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.columns import nested_literal
from softrec.functions.dates import strict_date
from softrec.functions.numbers import EPSILON, finite_or_null, round_half_away
from softrec.functions.vectors import argmax, array_to_columns, sum_columns
from softrec.operators.catalogue import Catalogue
from softrec.operators.joins import lookup

MIN_PRICE_SPREAD = 1.0

_EPSILON = 1e-300


def user_ids(*dfs: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values from one or more DataFrames."""
    ids = dfs[0].select("user_id")
    for df in dfs[1:]:
        ids = ids.union(df.select("user_id"))
    return ids.filter(F.col("user_id").isNotNull()).distinct()


def purchase_lines(invoices: DataFrame) -> DataFrame:
    """Select ``user_id`` and ``product_id`` from invoice lines where both are non-null."""
    return _drop_null_keys(invoices).select("user_id", "product_id")


def distinct_purchases(invoices: DataFrame) -> DataFrame:
    """Return the distinct user-product pairs."""
    return purchase_lines(invoices).distinct()


def purchase_history(
    invoices: DataFrame, catalogue_ids: DataFrame, n_products: int
) -> DataFrame:
    """Return the invoice line count, latest valid purchase date and ``in_catalogue`` flag per user and product."""
    purchases = (
        _drop_null_keys(invoices)
        .groupBy("user_id", "product_id")
        .agg(
            F.count("*").alias("n_lines"),
            F.max(strict_date(F.col("purchase_date"))).alias("last_purchase"),
        )
    )
    catalogue_flags = catalogue_ids.select(
        "product_id", F.lit(True).alias("in_catalogue")
    )
    joined_df = lookup(
        purchases, catalogue_flags, "product_id", n_products, "left", like=invoices
    )
    return joined_df.select(
        *purchases.columns, F.col("in_catalogue").isNotNull().alias("in_catalogue")
    )


def purchased_memberships(
    purchases: DataFrame, catalogue: Catalogue, like: DataFrame
) -> DataFrame:
    """Inner join ``distinct_purchases`` rows to the catalogue, adding ``probs`` and an ``n_products`` of 1."""
    return catalogue.attach(purchases, ["probs"], like=like).withColumn(
        "n_products", F.lit(1)
    )


def uniform_vector(n_clusters: int) -> Column:
    """Return the uniform vector for cold-start users, who have not purchased any catalogue product."""
    return nested_literal([1 / n_clusters] * n_clusters, "array<double>")


def membership_totals(n_clusters: int) -> list[Column]:
    """Build aggregates that count products and sum ``probs``, using the ``purchased_memberships`` column names."""
    sums = F.array(*map(F.sum, array_to_columns("probs", n_clusters)))
    return [F.count("*").alias("n_products"), sums.alias("probs")]


def vector_aggregates(n_clusters: int) -> list[Column]:
    """Build ``n_products`` and ``user_vec`` aggregates over raw or pre-aggregated ``purchased_memberships`` rows."""
    n_products = F.coalesce(F.sum("n_products"), F.lit(0))
    means = [
        F.try_divide(F.sum(membership), n_products)
        for membership in array_to_columns("probs", n_clusters)
    ]
    norm = sum_columns(means) + EPSILON
    vector = F.when(
        n_products > 0, F.array(*(mean / norm for mean in means))
    ).otherwise(uniform_vector(n_clusters))
    return [n_products.alias("n_products"), vector.alias("user_vec")]


def price_aggregates() -> list[Column]:
    """Build ``n_prices``, ``mean_price`` and ``std_price`` aggregates over a user's invoice lines."""
    price = finite_or_null("price")
    stddev = F.when(
        F.count(price) > 0, F.greatest(F.stddev_samp(price), F.lit(MIN_PRICE_SPREAD))
    )
    return [
        F.count(price).alias("n_prices"),
        F.avg(price).alias("mean_price"),
        stddev.alias("std_price"),
    ]


def cluster_vectors(
    users: DataFrame, invoices: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Add the mean cluster memberships of each user's catalogue purchases. Cold-start users get a uniform vector."""
    memberships = purchased_memberships(
        distinct_purchases(invoices), catalogue, like=invoices
    )
    vectors = memberships.groupBy("user_id").agg(
        *vector_aggregates(catalogue.n_clusters)
    )
    return users.join(vectors, "user_id", "left").select(
        *users.columns,
        F.coalesce("n_products", F.lit(0)).alias("n_products"),
        F.col("user_vec").isNull().alias("cold_start"),
        F.coalesce("user_vec", uniform_vector(catalogue.n_clusters)).alias("user_vec"),
    )


def price_statistics(invoices: DataFrame, users: DataFrame | None = None) -> DataFrame:
    """Compute the mean and sample standard deviation of prices paid, for each buyer and any additional ``users``."""
    prices = invoices.select("user_id", "price")
    if users is not None:
        prices = prices.unionByName(users.select("user_id"), allowMissingColumns=True)
    return (
        prices.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(*price_aggregates())
    )


def preferred_cluster(user_vec: Column) -> Column:
    """Return the cluster with the highest affinity, breaking ties by lowest cluster id."""
    return argmax(user_vec)


def cluster_preferences(user_vec: Column) -> dict[str, Column]:
    """Return cluster ids and rounded affinities in descending affinity order, breaking ties by highest id."""

    def build_sort_key(affinity: Column, cluster: Column) -> Column:
        return F.struct(
            F.when(affinity < _EPSILON, 0.0).otherwise(affinity).alias("affinity"),
            cluster.alias("id"),
        )

    ranking = F.sort_array(F.transform(user_vec, build_sort_key), asc=False)
    return {
        "preferred_clusters": ranking["id"],
        "cluster_probabilities": F.transform(
            ranking["affinity"], lambda affinity: round_half_away(affinity, 4)
        ),
    }


def segment_affinity(
    users: DataFrame, invoices: DataFrame, catalogue: Catalogue
) -> DataFrame:
    """Summarize preferences by segment and cluster. ``n_preferring`` and ``mean_affinity`` exclude cold-start users."""
    user_segments = (
        users.filter(F.col("user_id").isNotNull())
        .select("user_id", "segment")
        .distinct()
    )
    affinities = cluster_vectors(user_segments, invoices, catalogue).select(
        "segment",
        "cold_start",
        preferred_cluster(F.col("user_vec")).alias("preferred"),
        F.posexplode("user_vec").alias("cluster_id", "affinity"),
    )
    has_history = ~F.col("cold_start")
    return affinities.groupBy("segment", "cluster_id").agg(
        F.count("*").alias("n_users"),
        F.count_if("cold_start").alias("n_cold"),
        F.count_if(has_history & (F.col("preferred") == F.col("cluster_id"))).alias(
            "n_preferring"
        ),
        F.avg(F.when(has_history, F.col("affinity"))).alias("mean_affinity"),
    )


def _drop_null_keys(invoices: DataFrame) -> DataFrame:
    return invoices.filter(
        F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
    )
