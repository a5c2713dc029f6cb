"""Primary key and referential integrity checks for the input tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.operators.cleaning import FillValues
from softrec.operators.joins import lookup
from softrec.operators.profiles import user_ids
from softrec.runtime import run_concurrently

_MAX_EXAMPLES = 5


def validate_product_key(products: DataFrame) -> None:
    """Raise ``ValueError`` with example keys if any ``product_id`` is duplicated or null."""
    counts = products.groupBy("product_id").count()
    invalid = counts.filter((F.col("count") > 1) | F.col("product_id").isNull()).take(
        _MAX_EXAMPLES
    )
    if invalid:
        raise ValueError(
            f"product_id is repeated or missing in products: {[row.product_id for row in invalid]}"
        )


def audit_invoices(
    invoices: DataFrame, users: DataFrame, products: DataFrame
) -> DataFrame:
    """Count invoice lines by whether their user and product are missing, unknown, dropped by cleaning or known."""
    fill_values, n_users, n_products = run_concurrently(
        invoices.sparkSession,
        lambda: FillValues.fit(products),
        users.count,
        products.count,
    )
    product_status = (
        F.when(fill_values.filled()["price"] > 0, "known")
        .otherwise("dropped")
        .alias("product_status")
    )
    is_priced = F.coalesce(F.abs("price") < float("inf"), F.lit(False))
    pairs = invoices.groupBy("user_id", "product_id").agg(
        F.count("*").alias("n_lines"), F.count_if(~is_priced).alias("n_unpriced")
    )
    known_users = user_ids(users).withColumn("user_status", F.lit("known"))
    pairs = lookup(pairs, known_users, "user_id", n_users, "left", invoices)
    pairs = lookup(
        pairs,
        products.select("product_id", product_status),
        "product_id",
        n_products,
        "left",
        invoices,
    )
    return pairs.groupBy(
        _foreign_key_status("user"), _foreign_key_status("product")
    ).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_unpriced").alias("n_unpriced"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product_id").alias("n_products"),
    )


def _foreign_key_status(entity: str) -> Column:
    lookup_status = F.coalesce(f"{entity}_status", F.lit("unknown"))
    return (
        F.when(F.col(f"{entity}_id").isNull(), "missing")
        .otherwise(lookup_status)
        .alias(f"{entity}_status")
    )
