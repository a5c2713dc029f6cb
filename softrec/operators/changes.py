"""Change data capture (CDC) for the catalogue: deduplicate changes and merge them into the product table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change per product by ``changed_at``, then ``change_id``. Supports streaming DataFrames.

    Uses an aggregate instead of a window so partial aggregation reduces a hot key to one row per task before shuffling.
    """
    latest = F.max_by(
        F.struct(*changes.drop("product_id").columns),
        F.struct("changed_at", "change_id"),
    )
    return (
        changes.groupBy("product_id")
        .agg(latest.alias("latest"))
        .select("product_id", "latest.*")
    )


def apply_changes(products: DataFrame, latest: DataFrame) -> DataFrame:
    """Merge ``get_latest_changes`` output into the products, adding ``origin`` and the applied ``change_id``.

    An upsert overwrites every column present in the change, and a delete removes the row. Values are not cleaned.
    """
    changes = latest.select(
        "product_id", F.struct(*latest.drop("product_id").columns).alias("edit")
    )
    change = F.col("edit")
    merged_cols = [
        (
            F.when(change.isNull(), F.col(name)).otherwise(change[name]).alias(name)
            if name in latest.columns
            else name
        )
        for name in products.drop("product_id").columns
    ]
    origin = (
        F.when(change.isNull(), "unchanged")
        .when(F.col("was_listed"), "updated")
        .otherwise("inserted")
    )
    return (
        products.withColumn("was_listed", F.lit(True))
        .join(changes, "product_id", "full")
        .filter(change.isNull() | ~change["deleted"])
        .select(
            "product_id",
            *merged_cols,
            origin.alias("origin"),
            change["change_id"].alias("change_id"),
        )
    )
