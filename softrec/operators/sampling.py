"""Deterministic sampling by key hash, independent of row order, partitioning and task retries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def uniform_draw(key_col: str, seed: int) -> Column:
    """Hash each key to a deterministic, uniformly distributed value in (0, 1]."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key_col), 11) + 1) / float(
        2**53
    )


def uniform_sample(df: DataFrame, key_col: str, size: int, seed: int = 42) -> DataFrame:
    """Sample ``size`` rows without replacement, or all rows if there are fewer. ``key_col`` must be unique."""
    return df.orderBy(uniform_draw(key_col, seed), key_col).limit(size)
