"""Skew-aware joins from a large fact table to a lookup table, using broadcasts and key salting."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from softrec.functions.columns import estimate_size_bytes
from softrec.runtime import (
    local_table,
    materialize_by_key,
    materialize_observed,
    task_count,
)

BROADCAST_ROWS = 250_000
BROADCAST_BYTES = 64 * 2**20
ROWS_PER_LANE = 250_000

_MAX_HOT_KEYS = 1000
_SAMPLES_PER_SALT = 100
_SALTS_PER_TASK = 16
_BLOOM_WORD_BITS = 18
_BLOOM_BITS_PER_KEY = 3


@dataclass(frozen=True)
class HotKeys:
    """Skewed key values that have too many rows for a single task.

    ``lanes`` is a small table mapping each ``hot_key`` to its number of salts, ``n_lanes``, or None if there are no
    hot keys. Salted DataFrames hold the salt in the ``lane`` column.
    """

    lanes: DataFrame | None

    @classmethod
    def find(cls, facts_df: DataFrame, key: str, row_weight: float = 1.0) -> HotKeys:
        """Detect hot values of a string key by sampling. A missed key causes skew but never loses rows.

        ``row_weight`` is the processing cost of each row relative to an ordinary row.
        """
        rows_per_salt = max(ROWS_PER_LANE / row_weight, 1.0)
        samples_per_salt = min(_SAMPLES_PER_SALT, rows_per_salt)
        sample_df = facts_df.select(F.col(key).alias("key")).sample(
            samples_per_salt / rows_per_salt, seed=0
        )
        hot_counts_df = (
            sample_df.groupBy("key").count().filter(F.col("count") > samples_per_salt)
        )
        max_salts = _SALTS_PER_TASK * task_count(facts_df.sparkSession)
        rows = [
            {
                "hot_key": value,
                "n_lanes": min(math.ceil(count / samples_per_salt), max_salts),
            }
            for value, count in hot_counts_df.orderBy(F.desc("count")).take(
                _MAX_HOT_KEYS
            )
        ]
        return cls(
            local_table(facts_df.sparkSession, rows, "hot_key string, n_lanes int")
            if rows
            else None
        )

    def outgrows(self, previous: HotKeys) -> bool:
        """Return whether any key needs at least twice as many salts as it had in ``previous``."""
        new_counts, old_counts = (
            dict(x.lanes.collect()) if x.lanes is not None else {}
            for x in (self, previous)
        )
        return any(
            n_salts >= 2 * old_counts.get(key, 1) for key, n_salts in new_counts.items()
        )

    def spread(self, facts_df: DataFrame, key: str) -> DataFrame:
        """Repartition facts across all tasks by key and salt, so later joins on the key do not reshuffle them."""
        n_tasks = task_count(facts_df.sparkSession)
        if self.lanes is not None:
            return self.deal(facts_df, key).repartition(n_tasks, key, "lane")
        # Spark removes a repartition that matches an aggregation's shuffle, and would then coalesce small partitions.
        matches_shuffle_partitions = n_tasks == int(
            facts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return facts_df.repartition(
            2 * n_tasks if matches_shuffle_partitions else n_tasks, key
        )

    def gather(self, facts_df: DataFrame, key: str, within: str) -> DataFrame:
        """Repartition facts by key and salt for grouping. Rows with the same key and ``within`` value share a salt."""
        if self.lanes is None:
            return facts_df.repartition(key).withColumn("lane", F.lit(0))
        salt = F.coalesce(F.pmod(F.hash(within), "n_lanes"), F.lit(0))
        return (
            self._with_lanes(facts_df, key)
            .select(*facts_df.columns, salt.alias("lane"))
            .repartition(key, "lane")
        )

    def join(
        self, facts_df: DataFrame, table: DataFrame, on: Sequence[str], how: str
    ) -> DataFrame:
        """Run an inner, left or semi join, salting the key ``on[0]``. Facts salted by ``spread`` keep their salt."""
        if self.lanes is None:
            return facts_df.join(table, list(on), how)
        if "lane" not in facts_df.columns:
            return self.join(self.deal(facts_df, on[0]), table, on, how).drop("lane")
        return facts_df.join(
            table if "lane" in table.columns else self.copy(table, on[0]),
            [*on, "lane"],
            how,
        )

    def group(self, table: DataFrame, key: str) -> GroupedData:
        """Replicate rows per salt and group by key and salt, so ``join`` does not reshuffle the aggregates."""
        if self.lanes is None:
            return self.spread(table, key).groupBy(key)
        return (
            self.copy(table, key)
            .repartition(task_count(table.sparkSession), key, "lane")
            .groupBy(key, "lane")
        )

    def arrange(self, table: DataFrame, key: str) -> DataFrame:
        """Materialize a table pre-partitioned for ``join``, so repeated joins shuffle only the fact side."""
        if self.lanes is None:
            return materialize_by_key(table, key)
        return materialize_by_key(self.copy(table, key), key, "lane")

    def deal(self, facts_df: DataFrame, key: str) -> DataFrame:
        """Assign a salt to each row. Duplicate rows are only guaranteed the same salt within an input partition."""
        salt = F.coalesce(
            F.pmod(F.hash(F.spark_partition_id(), *facts_df.columns), "n_lanes"),
            F.lit(0),
        )
        return self._with_lanes(facts_df, key).select(
            *facts_df.columns, salt.alias("lane")
        )

    def copy(self, table: DataFrame, key: str) -> DataFrame:
        """Replicate each row once per salt of its key."""
        salts = F.sequence(F.lit(0), F.coalesce("n_lanes", F.lit(1)) - 1)
        return self._with_lanes(table, key).select(
            *table.columns, F.explode(salts).alias("lane")
        )

    def _with_lanes(self, rows: DataFrame, key: str) -> DataFrame:
        return rows.join(
            F.broadcast(self.lanes), F.col(key).eqNullSafe(F.col("hot_key")), "left"
        )


NO_HOT_KEYS = HotKeys(None)


@dataclass(frozen=True)
class KeySet:
    """A materialized key column, such as the users in a micro-batch, and whether it is small enough to broadcast."""

    keys: DataFrame
    is_small: bool

    @classmethod
    def store(cls, rows: DataFrame, key: str) -> tuple[DataFrame, KeySet]:
        """Materialize ``rows`` and measure the size of the key column in the same pass."""
        stored_df, size = materialize_observed(
            rows, n_rows=F.count("*"), n_bytes=estimate_size_bytes(rows.select(key))
        )
        return stored_df, cls(stored_df.select(key), fits_broadcast(stored_df, **size))

    def narrow(self, table: DataFrame, key: str) -> DataFrame:
        """Pre-filter a table to these keys without shuffling it.

        Key sets too large to broadcast use a fixed-size Bloom filter, so the result may contain false positives.
        """
        if self.is_small:
            return self.select(table, key)
        word_index, mask = _bloom_word_and_mask(key)
        bloom_df = (
            self.keys.toDF(key)
            .groupBy(word_index.alias("filter_word"))
            .agg(F.bit_or(mask).alias("filter_bits"))
        )
        might_contain = (word_index == F.col("filter_word")) & (
            mask.bitwiseAND(F.col("filter_bits")) == mask
        )
        return table.join(F.broadcast(bloom_df), might_contain, "left_semi")

    def select(self, table: DataFrame, key: str) -> DataFrame:
        """Filter a table to exactly these keys with a semi join."""
        keys_df = self.keys.toDF(key)
        return table.join(
            F.broadcast(keys_df) if self.is_small else keys_df, key, "left_semi"
        )


def fits_broadcast(table: DataFrame, n_rows: int, n_bytes: int | None = None) -> bool:
    """Check upper bounds on a table's rows and bytes against the broadcast limits. Measure the bytes if omitted."""
    if n_rows > BROADCAST_ROWS:
        return False
    return (
        table.agg(estimate_size_bytes(table)).first()[0] if n_bytes is None else n_bytes
    ) <= BROADCAST_BYTES


def distinct_lookup(
    pairs_df: DataFrame, table: DataFrame, key: str, table_rows: int, table_bytes: int
) -> DataFrame:
    """Deduplicate a two-column DataFrame and inner join it to a lookup table, shuffling it only once."""
    if fits_broadcast(table, table_rows, table_bytes):
        return pairs_df.distinct().join(F.broadcast(table), key)
    hot_keys, (value_col,) = HotKeys.find(pairs_df, key), pairs_df.drop(key).columns
    return hot_keys.join(
        hot_keys.gather(pairs_df, key, within=value_col).distinct(),
        table,
        [key],
        "inner",
    ).drop("lane")


def lookup(
    facts_df: DataFrame,
    table: DataFrame,
    key: str,
    table_rows: int,
    how: str = "inner",
    like: DataFrame | None = None,
    table_bytes: int | None = None,
) -> DataFrame:
    """Join facts to a lookup table, using a broadcast join if it ``fits_broadcast`` and a salted join otherwise.

    ``like`` is a DataFrame with the same hot keys as ``facts_df`` that is cheaper to sample. For streaming facts, a
    large lookup table is shuffled once rather than in every micro-batch.
    """
    if fits_broadcast(table, table_rows, table_bytes):
        return facts_df.join(F.broadcast(table), key, how)
    hot_keys = HotKeys.find(facts_df if like is None else like, key)
    return hot_keys.join(
        facts_df,
        hot_keys.arrange(table, key) if facts_df.isStreaming else table,
        [key],
        how,
    )


def _bloom_word_and_mask(key: str) -> tuple[Column, Column]:
    """Return a key's word index in the Bloom filter and its bit mask within that word."""
    key_hash = F.xxhash64(F.col(key).cast("string"))
    positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BLOOM_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in positions
    )
    return F.shiftrightunsigned(key_hash, 64 - _BLOOM_WORD_BITS), reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )
