"""Skew-resistant DataFrame helpers for data where one key holds most of the rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from softrec.functions.columns import estimate_size_bytes
from softrec.operators.joins import fits_broadcast
from softrec.runtime import task_count

AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Return one row per non-null ID, keeping the greatest ``content_col`` and breaking ties on the other columns.

    Checks for duplicates first to avoid shuffling a table whose IDs are already unique.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter("count > 1").count() == 0:
        return non_null_df
    row_struct = F.struct("*")
    max_row = F.max_by(row_struct, F.struct(content_col, F.to_json(row_struct)))
    return non_null_df.groupBy(id_col).agg(max_row.alias("chosen")).select("chosen.*")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's internal columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    salt_by: str,
    having: Column | str = "true",
    **aggregates: AggregateSpec,
) -> DataFrame:
    """Add group-level aggregates to each row and keep the groups that satisfy ``having``.

    Each aggregate pairs ``F.min``, ``F.max`` or ``F.sum`` with a column. Unlike a plain window, this never needs a
    whole group in one partition: rows are salted on ``salt_by``, and only one partial aggregate per salt is merged.
    """
    salted_df = _with_salt(df, salt_by)
    partial_df = salted_df.groupBy(*group_cols, "_lane").agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in aggregates.items())
    )
    window = Window.partitionBy(*group_cols)
    merged_df = partial_df.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggregates.items()}
    )
    return salted_df.join(merged_df.filter(having), [*group_cols, "_lane"]).drop(
        "_lane"
    )


def skew_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left-join a materialized lookup table with unique keys, without shuffling a hot key into one partition.

    The lookup table is broadcast if it is small enough. Otherwise, each key is looked up once per salt value.
    """
    if fits_broadcast(
        lookup_df, *lookup_df.agg(F.count("*"), estimate_size_bytes(lookup_df)).first()
    ):
        return df.join(F.broadcast(lookup_df), join_key, "left")
    salted_df = _with_salt(df, salt_by)
    salted_lookup_df = (
        salted_df.select(join_key, "_lane").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_lane"], "left").drop("_lane")


def _with_salt(df: DataFrame, salt_by: str) -> DataFrame:
    return df.withColumn(
        "_lane", F.pmod(F.hash(salt_by), F.lit(task_count(df.sparkSession)))
    )
