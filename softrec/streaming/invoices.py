"""Streaming jobs that aggregate invoice lines into user profiles and daily demand per cluster."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.functions.dates import strict_date
from softrec.functions.numbers import finite_or_null
from softrec.operators.catalogue import Catalogue
from softrec.operators.joins import HotKeys, KeySet
from softrec.operators.profiles import (
    purchased_memberships,
    price_aggregates,
    vector_aggregates,
)
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import KeyedTable
from softrec.streaming.deduplication import deduplicate_stream
from softrec.streaming.runner import AVAILABLE_NOW, Trigger, run_stream

# Sentinel cluster ID for invoice lines whose product is missing, unknown or not in the catalogue.
NO_CLUSTER = -1


def track_profiles(
    inputs: Inputs, catalogue: Catalogue, output: str, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Update and return ``profiles``: each buyer's cluster vector and price statistics.

    State holds one entry per user-product pair and a few running sums per user, so entry size does not grow with
    purchase history. When a new hot key would skew the join, the stream restarts from its checkpoint with a new plan.
    """
    table = KeyedTable(inputs.spark, f"{output}/profiles", ["user_id"])
    while True:
        snapshot_df = inputs.arrived("invoices")
        profiles_df = _aggregate_profiles(
            inputs.stream("invoices", trigger.files_per_batch),
            catalogue,
            like=snapshot_df,
        )
        if run_stream(
            profiles_df,
            "update",
            table.upsert,
            output,
            trigger,
            partial(_has_new_hot_key, inputs, snapshot_df),
        ):
            return table.read()


def track_demand(
    inputs: Inputs, catalogue: Catalogue, output: str, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Update and return ``demand``: line count and revenue per purchase day and cluster, including past days.

    Each micro-batch is pre-aggregated by product and day before the catalogue join, which avoids hot keys, and
    only the products in the batch are shuffled. The output table is the only state.
    """
    key_cols = ["purchase_day", "cluster_id"]
    table = KeyedTable(inputs.spark, f"{output}/demand", key_cols)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sales_df = batch_df.groupBy("product_id", "purchase_date").agg(
            F.count("*").alias("n_lines"),
            F.coalesce(F.sum(finite_or_null("price")), F.lit(0.0)).alias("revenue"),
        )
        sales_df, product_keys = KeySet.store(sales_df, "product_id")
        demand_df = (
            catalogue.narrowed(product_keys)
            .attach(sales_df, ["primary_cluster"], "left")
            .select(
                strict_date(F.col("purchase_date")).alias("purchase_day"),
                F.coalesce("primary_cluster", F.lit(NO_CLUSTER)).alias("cluster_id"),
                "n_lines",
                "revenue",
                F.lit(True).alias("is_new"),
            )
        )
        if batch_id > 0:
            demand_df = demand_df.unionByName(
                table.read(before=batch_id), allowMissingColumns=True
            )
        totals_df = demand_df.groupBy(key_cols).agg(
            F.sum("n_lines"), F.sum("revenue"), F.bool_or("is_new").alias("changed")
        )
        table.upsert(
            totals_df.filter("changed")
            .drop("changed")
            .toDF(*key_cols, "n_lines", "revenue"),
            batch_id,
        )

    lines_df = inputs.stream("invoices", trigger.files_per_batch).select(
        "product_id", "price", "purchase_date"
    )
    run_stream(lines_df, "append", process_batch, output, trigger)
    return table.read()


def _aggregate_profiles(
    invoices: DataFrame, catalogue: Catalogue, like: DataFrame
) -> DataFrame:
    lines_df = invoices.filter(F.col("user_id").isNotNull())
    key_cols = ["user_id", "product_id"]
    memberships_df = purchased_memberships(
        deduplicate_stream(lines_df.select(*key_cols).dropna(), key_cols),
        catalogue,
        like,
    )
    return (
        lines_df.select("user_id", "price", F.lit(True).alias("is_line"))
        .unionByName(memberships_df, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            F.count("is_line").alias("n_lines"),
            *vector_aggregates(catalogue.n_clusters),
            *price_aggregates(),
        )
    )


def _has_new_hot_key(inputs: Inputs, planned_for: DataFrame) -> bool:
    return HotKeys.find(inputs.arrived("invoices"), "product_id").outgrows(
        HotKeys.find(planned_for, "product_id")
    )
