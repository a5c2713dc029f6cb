"""Distributed feature vectors and the sum aggregation needed for model fitting."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from softrec.functions.arrow import to_matrix

Key = TypeVar("Key", bound=Hashable)
Statistic = Callable[[np.ndarray], np.ndarray]
Combiner = Callable[[np.ndarray, np.ndarray], np.ndarray]

# A block and its intermediate arrays should fit in a CPU core's cache.
_BLOCK_ROWS = 512
_MIN_PARTITION_ROWS = 2500
_MAX_PARTITION_ROWS = 500_000
_PARTIAL_SCHEMA = StructType().add("part", LongType()).add("sums", BinaryType())


class Points:
    """A DataFrame's ``features`` column, packed into small dense blocks.

    A single pass normally uses the existing partitioning. For multiple passes, use this class as a context manager
    to repartition, sort and cache the data. The unique ``key`` then makes row placement deterministic, so sums are
    bitwise reproducible, even when blocks are recomputed after executor loss. Sorting by the trailing features keeps
    the number of distinct labels per block low.
    """

    def __init__(self, rows: DataFrame, key: str, count: int, fan_in: int = 32) -> None:
        if count == 0:
            raise ValueError("there are no points to work on")
        self.rows = rows.select(F.col(key).alias("key"), "features")
        self.count = count
        self._fan_in = fan_in
        self._cached: DataFrame | None = None
        min_parts, max_parts = (
            math.ceil(count / size)
            for size in (_MAX_PARTITION_ROWS, _MIN_PARTITION_ROWS)
        )
        self._partitions = max(
            min_parts, min(max_parts, rows.sparkSession.sparkContext.defaultParallelism)
        )

    def __enter__(self) -> Points:
        partitioned_df = self.rows.repartition(self._partitions, "key")
        self._cached = _blocks(
            partitioned_df.sortWithinPartitions(F.reverse("features"), "key")
        ).persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._cached.unpersist()
        self._cached = None

    def sum(
        self, statistics: Mapping[Key, Statistic], combine: Combiner = np.add
    ) -> dict[Key, np.ndarray]:
        """Sum statistics over all blocks of shape (d, n) in one pass. ``combine`` can be any associative function."""
        stat_funcs = list(statistics.values())

        def aggregate_blocks(blocks: Iterator[np.ndarray]) -> list[np.ndarray]:
            return _add(
                ([func(block) for func in stat_funcs] for block in blocks), combine
            )

        return self.sum_partitions(list(statistics), aggregate_blocks, combine)

    def sum_partitions(
        self,
        keys: Sequence[Key],
        partition_func: Callable[[Iterator[np.ndarray]], list[np.ndarray]],
        combine: Combiner = np.add,
    ) -> dict[Key, np.ndarray]:
        """Apply ``partition_func`` to each partition's blocks and combine the results.

        The function must return one array per key, or an empty list for an empty partition. Each task emits at most
        one row. Rows are merged by tree aggregation, so no merge step receives more than ``fan_in`` of them.
        """
        if not keys:
            return {}

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = partition_func(_unpack_blocks(batches))
            if sums:
                yield pa.record_batch(
                    {
                        "part": [TaskContext.get().partitionId()],
                        "sums": [pickle.dumps(sums)],
                    }
                )

        def merge_group(partials: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "part": partials["parent"][:1],
                    "sums": [pickle.dumps(_merge(partials, combine))],
                }
            )

        blocks, n_partials = self._blocks_and_partitions()
        partials = blocks.mapInArrow(sum_partition, _PARTIAL_SCHEMA)
        while n_partials > self._fan_in:
            with_parent_df = partials.withColumn(
                "parent", F.floor(F.col("part") / self._fan_in)
            )
            partials = with_parent_df.groupBy("parent").applyInArrow(
                merge_group, _PARTIAL_SCHEMA
            )
            n_partials = math.ceil(n_partials / self._fan_in)
        return dict(zip(keys, _merge(partials.toArrow(), combine), strict=True))

    def _blocks_and_partitions(self) -> tuple[DataFrame, int]:
        if self._cached is not None:
            return self._cached, self._partitions
        input_partitions = self.rows.rdd.getNumPartitions()
        if 2 * input_partitions < self._partitions:
            return (
                _blocks(self.rows.repartition(self._partitions, "key")),
                self._partitions,
            )
        return _blocks(self.rows), input_partitions


def _blocks(rows: DataFrame) -> DataFrame:
    return rows.select("features").mapInArrow(_pack_blocks, "width int, block binary")


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        matrix = to_matrix(batch["features"])
        blocks = [
            block.T.tobytes()
            for block in np.array_split(matrix, math.ceil(len(matrix) / _BLOCK_ROWS))
        ]
        yield pa.record_batch(
            {"width": np.full(len(blocks), matrix.shape[1], np.int32), "block": blocks}
        )


def _unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for width, block in zip(batch["width"], batch["block"], strict=True):
            yield np.frombuffer(block.as_py()).reshape(width.as_py(), -1)


def _add(partials: Iterable[list[np.ndarray]], combine: Combiner) -> list[np.ndarray]:
    sums: list[np.ndarray] = []
    for partial in partials:
        sums = list(map(combine, sums, partial)) if sums else partial
    return sums


def _merge(partials: pa.Table, combine: Combiner) -> list[np.ndarray]:
    return _add(
        (
            pickle.loads(partials["sums"][i].as_buffer())
            for i in np.argsort(partials["part"])
        ),
        combine,
    )
