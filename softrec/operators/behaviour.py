"""Per-user recency, frequency and monetary (RFM) metrics for customer segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.functions.dates import strict_date
from softrec.functions.numbers import finite_or_null
from softrec.operators.joins import lookup
from softrec.operators.profiles import user_ids

SEGMENT_FEATURES = ("recency_days", "log_invoices", "log_spend")


def compute_user_activity(users: DataFrame, invoices: DataFrame) -> DataFrame:
    """Compute each user's distinct invoice count, total spend and recency in days as of the latest purchase overall."""
    purchase_date = strict_date(F.col("purchase_date"))
    (max_epoch_day,) = (
        invoices.select("purchase_date")
        .distinct()
        .agg(F.max(F.unix_date(purchase_date)))
        .first()
    )
    totals = (
        invoices.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.count_distinct("invoice_id").alias("n_invoices"),
            (
                F.lit(max_epoch_day).cast("int") - F.max(F.unix_date(purchase_date))
            ).alias("recency_days"),
            F.sum(finite_or_null("price")).alias("total_spend"),
        )
    )
    return (
        user_ids(users)
        .join(totals, "user_id", "left")
        .fillna(0, ["n_invoices", "total_spend"])
    )


def with_category_spend(
    users: DataFrame, invoices: DataFrame, catalogue: DataFrame, n_products: int
) -> DataFrame:
    """Add ``category_spend``, a map from each purchased category to the user's total spend in it."""
    priced_lines = invoices.select(
        "user_id", "product_id", finite_or_null("price").alias("price")
    ).dropna()
    categorised = lookup(
        priced_lines,
        catalogue.select("product_id", "category"),
        "product_id",
        n_products,
    )
    spend = _spend_by_category(categorised, "user_id")
    return users.join(spend, "user_id", "left").withColumn(
        "category_spend",
        F.coalesce("category_spend", F.create_map().cast("map<string, double>")),
    )


def build_segment_features(user_activity: DataFrame) -> DataFrame:
    """Build ``SEGMENT_FEATURES`` for users with a dated purchase. Log transforms reduce the influence of outliers."""
    return user_activity.filter(F.col("recency_days").isNotNull()).select(
        "user_id",
        F.col("recency_days").cast("double"),
        F.log1p("n_invoices").alias("log_invoices"),
        F.log1p(F.greatest("total_spend", F.lit(0.0))).alias("log_spend"),
    )


def summarize_segments(members: DataFrame) -> DataFrame:
    """Compute the user count, mean activity metrics and total ``category_spend`` per ``cluster_id``."""
    averages = members.groupBy("cluster_id").agg(
        F.count("*").alias("size"),
        F.avg("recency_days").alias("mean_recency_days"),
        F.avg("n_invoices").alias("mean_invoices"),
        F.avg("total_spend").alias("mean_spend"),
    )
    amounts = members.select(
        "cluster_id", F.explode("category_spend").alias("category", "price")
    )
    return averages.join(
        _spend_by_category(amounts, "cluster_id"), "cluster_id", "left"
    )


def _spend_by_category(amounts: DataFrame, group_key: str) -> DataFrame:
    entries = F.sort_array(F.collect_list(F.struct("category", "spend")))
    totals = amounts.groupBy(group_key, "category").agg(F.sum("price").alias("spend"))
    return totals.groupBy(group_key).agg(
        F.map_from_entries(entries).alias("category_spend")
    )
