"""Build the levels of a search index with Spark: blocks of similar items, then pages of their bounding boxes."""

from __future__ import annotations

import math
from bisect import bisect
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import runs, to_matrix
from softrec.operators.sampling import uniform_draw
from softrec.operators.search.layout import KDTree
from softrec.operators.search.nodes import NODE_SCHEMA, Block, Page
from softrec.runtime import materialize_counted, materialize_observed

# Block ids come from monotonically_increasing_id(), which stores the partition id from this bit upward.
_PARTITION_SHIFT = 33
_BLOCK_BITS_PER_PARTITION = 2
_MAX_CELLS = 4096
_SAMPLES_PER_CELL = 64


@dataclass(frozen=True)
class IndexLimits:
    """Limits on per-task memory use and broadcast size.

    A table is split into blocks of about ``block_rows`` rows, capped at ``block_bytes``. A page has about
    ``2 ** page_bits`` children, and the beam widens by a factor of ``beam_growth`` each round. An index of at most
    ``broadcast_bytes`` is broadcast to avoid shuffling the searches, with identical results. For a larger index, a
    subset of that size is broadcast, chosen from a sample of ``sample_searches`` searches. While many searches remain
    unfinished, more subsets are broadcast, up to ``max_excerpts`` in total. The remaining searches use a shuffle.
    """

    block_rows: int = 32_768
    block_bytes: int = 64 * 2**20
    page_bits: int = 9
    beam_growth: int = 8
    broadcast_bytes: int = 64 * 2**20
    sample_searches: int = 2048
    max_excerpts: int = 8

    def parent(self, level: int) -> Column:
        """Return the parent page id of a ``node`` at the given level. Blocks are level 0."""
        block_shift = _PARTITION_SHIFT + self.page_bits - _BLOCK_BITS_PER_PARTITION
        return F.shiftright("node", self.page_bits if level else block_shift)


DEFAULT_LIMITS = IndexLimits()


def build_levels(
    items: DataFrame, n_items: int, limits: IndexLimits
) -> tuple[list[DataFrame], int]:
    """Materialize the index levels from blocks to root, and return them with the blocks' total size in bytes.

    Each level has a ``node`` column plus ``NODE_SCHEMA``, and the last has at most one row. Shuffle-based searches
    start at a page, so even a single block gets a parent page if it is too large to broadcast.
    """
    n_bytes = F.coalesce(
        F.sum(F.octet_length("payload") + F.octet_length("details")), F.lit(0)
    )
    level, metrics = materialize_observed(
        _blocks(items, n_items, limits), n_nodes=F.count("*"), n_bytes=n_bytes
    )
    levels, n_nodes = [level], metrics["n_nodes"]
    while (
        n_nodes > 1 or len(levels) == 1 and metrics["n_bytes"] > limits.broadcast_bytes
    ):
        level, n_nodes = materialize_counted(
            _pages(level, limits.parent(len(levels) - 1))
        )
        levels.append(level)
    return levels, metrics["n_bytes"]


def _blocks(items: DataFrame, n_items: int, limits: IndexLimits) -> DataFrame:
    """Split the items into blocks, a few per task. The result does not depend on the input partitioning."""
    part, n_parts = _parts(items, n_items, limits)
    n_partitions = math.ceil(n_parts / 2**_BLOCK_BITS_PER_PARTITION)
    partitioned = items.withColumn("part", part).repartitionById(
        n_partitions, F.shiftright("part", _BLOCK_BITS_PER_PARTITION)
    )

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part_runs in groupby(runs(batches, "part"), key=itemgetter(0)):
            part_batches = (batch.drop_columns("part") for _, batch in part_runs)
            yield from map(
                Block.build,
                _rebatch(part_batches, 2 * limits.block_rows, limits.block_bytes),
            )

    sorted_items = partitioned.sortWithinPartitions(
        "part", F.col("item.layout")[0], items.columns[0]
    )
    return sorted_items.mapInArrow(build_blocks, NODE_SCHEMA).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _parts(items: DataFrame, n_items: int, limits: IndexLimits) -> tuple[Column, int]:
    """Return a column that assigns each item to a part (its target block), and the number of parts.

    Parts are the cells of a k-d tree fitted to a bounded sample. An oversized cell, such as one with many duplicate
    points, is split further by the first layout axis and then by id.
    """
    if n_items <= limits.block_rows:
        return F.lit(0), 1
    fraction = min(
        1.0,
        min(math.ceil(n_items / limits.block_rows), _MAX_CELLS)
        * _SAMPLES_PER_CELL
        / n_items,
    )
    sampled_items = items.filter(uniform_draw(items.columns[0], 0) <= fraction).select(
        items.columns[0], "item.layout"
    )
    ids, layout = sampled_items.toArrow().sort_by(items.columns[0]).columns
    sample = to_matrix(layout)
    samples_per_block = max(round(fraction * limits.block_rows), 1)
    tree = KDTree.fit(sample, max(samples_per_block, len(sample) // _MAX_CELLS))

    split_points = {}
    parts_per_cell = np.zeros(len(tree.lower), np.int32)
    for cell, members in groupby(
        sorted(zip(tree.locate(sample), sample[:, 0], ids.to_pylist())),
        key=itemgetter(0),
    ):
        members = [member[1:] for member in members]
        parts_per_cell[cell] = n_parts = max(round(len(members) / samples_per_block), 1)
        split_points[cell] = [
            members[len(members) * i // n_parts] for i in range(1, n_parts)
        ]

    @F.arrow_udf("int")
    def assign_parts(ids: pa.Array, layout: pa.Array) -> pa.Array:
        points = to_matrix(layout)
        cell_ids = tree.locate(points)
        parts = (parts_per_cell.cumsum(dtype=np.int32) - parts_per_cell)[cell_ids]
        for row in np.flatnonzero(parts_per_cell[cell_ids] > 1):
            parts[row] += bisect(
                split_points[cell_ids[row]], (points[row, 0], ids[row].as_py())
            )
        return pa.array(parts)

    return assign_parts(items.columns[0], "item.layout"), int(parts_per_cell.sum())


def _rebatch(
    batches: Iterator[pa.RecordBatch], max_rows: int, max_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into the largest tables that ``max_rows`` and ``max_bytes`` allow."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        row_limit = max(1, min(max_rows, len(table) * max_bytes // table.nbytes))
        while len(table) > row_limit:
            yield table[:row_limit]
            table = table[row_limit:]
        buffered = table.to_batches()
    yield pa.Table.from_batches(buffered)


def _pages(nodes: DataFrame, parent: Column) -> DataFrame:
    def build_page(children: pa.Table) -> pa.Table:
        return pa.table(Page.build(children)).append_column(
            "node", children["page"][:1]
        )

    boxes = nodes.drop("payload", "details", "slots").withColumn("page", parent)
    return boxes.groupBy("page").applyInArrow(build_page, f"{NODE_SCHEMA}, node bigint")
