"""Helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column in a mapping to its key."""
    return [column.alias(name) for name, column in columns.items()]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build an arbitrarily nested array or map literal, which the optimizer constant-folds."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def estimate_size_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates a DataFrame's in-memory size in bytes."""

    def column_size_sql(name: str, data_type: str) -> str:
        if data_type in ("string", "binary"):
            return f"octet_length(`{name}`)"
        if data_type == "array<double>":
            return f"8 * array_size(`{name}`)"
        return f"octet_length(to_json(`{name}`))" if "<" in data_type else "0"

    row_size_sql = " + ".join(
        f"8L + coalesce({column_size_sql(*column)}, 0)" for column in df.dtypes
    )
    return F.expr(f"coalesce(sum({row_size_sql}), 0)")


def aggregate_rows(df: DataFrame, rows: Iterable[Mapping[str, Column]]) -> DataFrame:
    """Compute multiple rows of global aggregates in a single scan."""
    structs = F.array(*(F.struct(*alias_columns(row)) for row in rows))
    return df.agg(structs.alias("rows")).select(F.inline("rows"))
