"""Scoring strategies: built-in ones from the config and custom ones from a site's table."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.config import COMPONENTS, STRATEGIES, Weights
from softrec.functions.vectors import sum_columns
from softrec.runtime import collect_bounded, local_table

MAX_STRATEGIES = 1000


def strategy_table(
    custom: DataFrame, built_in: Mapping[str, Weights] = STRATEGIES
) -> DataFrame:
    """Return one row per strategy, with its six weight columns and their sum."""
    custom_weights = _resolve_custom_weights(custom, built_in).select(
        "strategy", F.lit(False).alias("built_in"), *COMPONENTS
    )
    built_in_rows = [
        {"strategy": name, "built_in": True, **weights._asdict()}
        for name, weights in built_in.items()
    ]
    strategies = local_table(
        custom.sparkSession, built_in_rows, custom_weights.schema
    ).union(custom_weights)
    return strategies.withColumn("weight_sum", sum_columns(map(F.col, COMPONENTS)))


def resolve_strategies(
    custom: DataFrame | None, built_in: Mapping[str, Weights] = STRATEGIES
) -> dict[str, Weights]:
    """Return the weights of all built-in and custom strategies, keyed by name."""
    custom_rows = (
        []
        if custom is None
        else collect_bounded(
            _resolve_custom_weights(custom, built_in), MAX_STRATEGIES, "strategies"
        )
    )
    return {
        **built_in,
        **{name: Weights(*weights) for name, *weights in sorted(custom_rows)},
    }


def component_weights(
    custom: DataFrame | None, component: str, built_in: Collection[str] = STRATEGIES
) -> dict[str, float]:
    """Return the weight of an extra component, such as a caller's own score, in each custom strategy that lists it."""
    if custom is None:
        return {}
    matching = custom.filter(
        (F.col("component") == component) & ~F.col("strategy").isin(list(built_in))
    ).dropna()
    return dict(
        collect_bounded(
            matching.groupBy("strategy").max("weight"), MAX_STRATEGIES, "strategies"
        )
    )


def _resolve_custom_weights(
    custom: DataFrame, built_in: Mapping[str, Weights]
) -> DataFrame:
    """Pivot custom weights to one row per strategy.

    Missing components default to 0, unknown ones are ignored, and built-in strategies cannot be overridden.
    """
    weights = [
        F.coalesce(
            F.max(F.when(F.col("component") == name, F.col("weight"))), F.lit(0.0)
        ).alias(name)
        for name in COMPONENTS
    ]
    return (
        custom.filter(~F.col("strategy").isin(list(built_in)))
        .groupBy("strategy")
        .agg(*weights)
    )
