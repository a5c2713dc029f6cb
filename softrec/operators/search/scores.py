"""Column builders for the search and item tables that define how a search scores an item.

    score = offset + search terms . item terms
            + (sum of gains) * exp(-0.5 * (difference of centers / sum of widths) ** 2)
            + for each key, on_match if the search and item keys match, otherwise on_miss

The formula is symmetric, so users can search for products and products for users.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

Number = Column | float


class GaussianTerm(NamedTuple):
    """Gaussian parameters of a search or an item. The search and item widths must sum to more than 0."""

    center: Number = 0.0
    width: Number = 0.0
    gain: Number = 0.0


class KeyRule(NamedTuple):
    """Score adjustments for items that do and do not match a search's key. A null key has no effect."""

    key: Column
    on_match: Number = 0.0
    on_miss: Number = 0.0

    @classmethod
    def only(cls, key: Column) -> KeyRule:
        """Create a rule that excludes all items that do not match ``key``."""
        return cls(key, on_miss=-math.inf)


_NO_GAUSSIAN = GaussianTerm(width=1.0)


def item(
    terms: Sequence[Number],
    layout: Sequence[Number],
    bell: GaussianTerm = _NO_GAUSSIAN,
    keys: Sequence[Column] = (),
) -> Column:
    """Build the ``item`` struct column for a table to be indexed.

    ``layout`` gives the item's coordinates in a space where distance approximates the possible difference in score.
    Its first axis should be the one along which scores improve for all searches.
    """
    return F.struct(
        _numbers(terms).alias("terms"),
        _numbers(layout).alias("layout"),
        *(_to_double(value).alias(name) for name, value in bell._asdict().items()),
        *_key_strings_and_hashes(keys),
    ).alias("item")


def search(
    terms: Sequence[Number],
    size: Column | int,
    offset: Number = 0.0,
    bell: GaussianTerm = _NO_GAUSSIAN,
    rules: Sequence[KeyRule] = (),
    center_range: tuple[Number, Number] = (-math.inf, math.inf),
    slack: Number = 0.0,
) -> Column:
    """Build the ``search`` struct column, which requests the top ``size`` items for each row.

    Items whose center lies outside ``center_range`` are excluded. A ``slack`` above 0 makes the search
    approximate: it may miss items, but none that outscores its last hit by more than that fraction.
    """
    return F.struct(
        _numbers(terms).alias("terms"),
        _to_double(offset).alias("offset"),
        *(_to_double(value).alias(name) for name, value in bell._asdict().items()),
        _to_double(center_range[0]).alias("lowest"),
        _to_double(center_range[1]).alias("highest"),
        *_key_strings_and_hashes([rule.key for rule in rules]),
        _numbers(
            [F.when(rule.key.isNull(), 0.0).otherwise(rule.on_match) for rule in rules]
        ).alias("on_match"),
        _numbers(
            [F.when(rule.key.isNull(), 0.0).otherwise(rule.on_miss) for rule in rules]
        ).alias("on_miss"),
        F.lit(size).cast("int").alias("size"),
        _to_double(slack).alias("slack"),
    ).alias("search")


def _to_double(value: Number) -> Column:
    return F.lit(value).cast("double")


def _numbers(values: Sequence[Number]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<double>")


def _key_strings_and_hashes(keys: Sequence[Column]) -> tuple[Column, Column]:
    """Return the keys as strings, used for exact matching, and as hashes, used only for Bloom filter pruning."""
    key_strings = [key.cast("string") for key in keys]
    hashes = F.array(*map(F.xxhash64, key_strings)).cast("array<bigint>")
    return F.array(*key_strings).cast("array<string>").alias("keys"), hashes.alias(
        "hashes"
    )
