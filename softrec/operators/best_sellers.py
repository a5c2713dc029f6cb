"""Best-seller profiles and recommendations per product cluster or customer segment, ranked by distinct buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from softrec.operators.catalogue import Catalogue
from softrec.operators.joins import NO_HOT_KEYS, lookup
from softrec.operators.profiles import (
    cluster_vectors,
    preferred_cluster,
    purchase_lines,
    distinct_purchases,
)
from softrec.operators.search import scores
from softrec.operators.search.index import Exclusions, SearchIndex
from softrec.operators.search.scores import GaussianTerm
from softrec.operators.search.tree import DEFAULT_LIMITS, IndexLimits
from softrec.runtime import materialize


def with_sales(catalogue: Catalogue, invoices: DataFrame) -> DataFrame:
    """Return every product with its ``cluster_id``, distinct buyer count and invoice line count."""
    per_buyer = (
        invoices.filter(F.col("product_id").isNotNull())
        .groupBy("product_id", "user_id")
        .count()
    )
    sales = per_buyer.groupBy("product_id").agg(
        F.count("user_id").alias("n_buyers"), F.sum("count").alias("n_lines")
    )
    products = catalogue.products.select(
        "product_id", F.col("primary_cluster").alias("cluster_id")
    )
    return products.join(sales, "product_id", "left").fillna(0, ["n_buyers", "n_lines"])


def top_products(
    catalogue: Catalogue, invoices: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` products in each product cluster by distinct buyer count."""
    ranked = _top_n_per_cluster(with_sales(catalogue, invoices), top_n)
    return ranked.select("cluster_id", "rank", "product_id", "n_buyers", "n_lines")


def compute_segment_support(
    members: DataFrame, n_members: int, invoices: DataFrame
) -> DataFrame:
    """Count distinct buyers among ``members`` per segment (``cluster_id``) and product, as ``n_buyers``."""
    purchases = lookup(
        distinct_purchases(invoices),
        members.select("user_id", "cluster_id"),
        "user_id",
        n_members,
        like=invoices,
    )
    return purchases.groupBy("cluster_id", "product_id").agg(
        F.count("*").alias("n_buyers")
    )


def collect_top_products(support: DataFrame, top_n: int) -> DataFrame:
    """Collect each segment's top products and buyer counts from ``compute_segment_support`` into parallel arrays."""
    entries = F.sort_array(F.collect_list(F.struct("rank", "product_id", "n_buyers")))
    aggregates = entries["product_id"].alias("top_products"), entries["n_buyers"].alias(
        "top_buyers"
    )
    return _top_n_per_cluster(support, top_n).groupBy("cluster_id").agg(*aggregates)


def recommend_best_sellers(
    catalogue: Catalogue,
    invoices: DataFrame,
    users: DataFrame,
    top_n: int = 10,
    limits: IndexLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Recommend unpurchased best sellers from each user's preferred cluster. ``users`` must be distinct."""
    # Use the cluster ID as the center so a single-value range filters on it. It also dominates the index layout.
    cluster_id = F.col("cluster_id")
    n_buyers = F.col("n_buyers")
    item = scores.item(
        [n_buyers],
        layout=[F.log1p(n_buyers), cluster_id * 100.0],
        bell=GaussianTerm(center=cluster_id),
    )
    items = materialize(with_sales(catalogue, invoices)).select("product_id", item)
    index = SearchIndex(items, catalogue.size, limits)

    vectors = cluster_vectors(NO_HOT_KEYS.spread(users, "user_id"), invoices, catalogue)
    preferences = vectors.withColumn("cluster_id", preferred_cluster(F.col("user_vec")))
    query = scores.search([1.0], top_n, center_range=(cluster_id, cluster_id))
    queries = preferences.select(
        "user_id", cluster_id, F.array_max("user_vec").alias("probability"), query
    )
    return _recommend_unpurchased(index, queries, invoices)


def recommend_by_support(
    products: DataFrame,
    n_products: int,
    support: DataFrame,
    users: DataFrame,
    invoices: DataFrame,
    n_segments: int,
    top_n: int = 10,
) -> DataFrame:
    """Add each user's top unpurchased products by ``support`` in their ``cluster_id``. All products are candidates."""
    buyer_counts = [
        F.sum(F.when(F.col("cluster_id") == segment, F.col("n_buyers")))
        for segment in range(n_segments)
    ]
    by_product = support.groupBy("product_id").agg(
        F.array(*buyer_counts).alias("buyers")
    )
    terms = [
        F.coalesce(F.col("buyers")[segment], F.lit(0)) for segment in range(n_segments)
    ]
    items = materialize(
        products.select("product_id").join(by_product, "product_id", "left")
    )
    index = SearchIndex(
        items.select(
            "product_id", scores.item(terms, layout=list(map(F.log1p, terms)))
        ),
        n_products,
    )
    segment_one_hot = [
        (F.col("cluster_id") == segment).cast("double") for segment in range(n_segments)
    ]
    return _recommend_unpurchased(
        index,
        NO_HOT_KEYS.spread(users, "user_id").select(
            "*", scores.search(segment_one_hot, top_n)
        ),
        invoices,
    )


def _top_n_per_cluster(sales: DataFrame, top_n: int) -> DataFrame:
    """Keep the ``top_n`` rows by ``n_buyers`` per ``cluster_id``. Spark limits each task's rows before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("cluster_id").orderBy(F.desc("n_buyers"), "product_id")
    )
    return sales.withColumn("rank", rank).filter(F.col("rank") <= top_n)


def _recommend_unpurchased(
    index: SearchIndex, queries: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Replace each user's ``search`` with ``recommended_products``, excluding products they already purchased."""
    purchased = index.pack(
        purchase_lines(invoices).withColumnRenamed("user_id", "owner")
    )
    results = index.search(
        queries.withColumnRenamed("user_id", "owner"), Exclusions(purchased)
    )
    recommendations = results.withColumn(
        "recommended_products", F.col("hits.product_id")
    ).drop("hits")
    return recommendations.withColumnRenamed("owner", "user_id")
