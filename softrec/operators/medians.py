"""Exact and approximate medians for arbitrarily large columns.

Spark's built-in exact median collects every distinct value in a single task. Here, each scan builds a histogram
with a bounded number of buckets, and the next scan refines only the bucket that contains the median.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.columns import aggregate_rows, nested_literal
from softrec.functions.numbers import finite_or_null

# The value range is unknown on the first scan, so use 64 buckets per power of two, starting at 2 ** -1074.
_MAGNITUDE_BUCKET = (
    "if(value = 0, 0, bigint(sign(value)) * floor((log2(abs(value)) + 1075) * 64))"
)
_REFINEMENT_BUCKETS = 16_384


class _Bucket(NamedTuple):
    low: float
    high: float
    size: int


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the exact median of each column's finite values, or None if there are none.

    For even counts, the two middle values are averaged. Decimal data takes two scans. The worst case is five, which
    exhausts the precision of a double.
    """
    medians: dict[str, float | None] = dict.fromkeys(columns)
    histograms = _compute_histograms(
        _unpivot_columns(df, columns), F.expr(_MAGNITUDE_BUCKET)
    )
    counts = {
        name: sum(bucket.size for bucket in buckets)
        for name, buckets in histograms.items()
    }
    ranks = {name: ((count - 1) // 2, count // 2) for name, count in counts.items()}
    while True:
        ranges = {}
        for name, buckets in histograms.items():
            cum_counts = list(accumulate(bucket.size for bucket in buckets))
            lower_idx, upper_idx = (
                bisect_right(cum_counts, rank) for rank in ranks[name]
            )
            if (
                lower_idx != upper_idx
                or buckets[lower_idx].low == buckets[lower_idx].high
            ):
                medians[name] = buckets[lower_idx].high / 2 + buckets[upper_idx].low / 2
            else:
                ranges[name] = buckets[lower_idx][:2]
                ranks[name] = tuple(
                    rank - cum_counts[lower_idx] + buckets[lower_idx].size
                    for rank in ranks[name]
                )
        if not ranges:
            return medians
        bounds = nested_literal(ranges, "map<string, array<double>>")[
            F.col("column_name")
        ]
        value = F.col("value")
        low = bounds[0]
        high = bounds[1]
        in_range_df = _unpivot_columns(df, list(ranges)).filter(
            value.between(low, high)
        )
        histograms = _compute_histograms(
            in_range_df, F.floor((value - low) / (high - low) * _REFINEMENT_BUCKETS)
        )


def compute_approximate_medians(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.001
) -> DataFrame:
    """Compute each column's finite value count and approximate median, within ``rank_error``, in a single scan."""
    accuracy = math.ceil(4 / rank_error)
    aggregations = [
        {
            "column_name": F.lit(name),
            "n_values": F.count(finite_or_null(name)),
            "median_estimate": F.percentile_approx(finite_or_null(name), 0.5, accuracy),
        }
        for name in columns
    ]
    return aggregate_rows(df, aggregations)


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    numeric_df = df.select(*(F.col(name).cast("double") for name in columns))
    return numeric_df.unpivot([], list(columns), "column_name", "value")


def _compute_histograms(
    values_df: DataFrame, bucket: Column
) -> dict[str, list[_Bucket]]:
    """Return the non-empty histogram buckets of each column's finite values, in ascending order."""
    grouped = values_df.filter(F.abs("value") < math.inf).groupBy(
        "column_name", bucket.alias("bucket")
    )
    histograms: dict[str, list[_Bucket]] = {}
    for name, _, *stats in sorted(
        grouped.agg(F.min("value"), F.max("value"), F.count("*")).collect()
    ):
        histograms.setdefault(name, []).append(_Bucket(*stats))
    return histograms
