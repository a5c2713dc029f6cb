"""A broadcastable subset of a large index, containing the leaves that most searches need.

Most searches scan the same few leaves. A partial index stores the items of those leaves and only the bounding boxes of
the rest, so a task can tell whether a top-k result is final. Leaf selection affects how many searches finish early,
never their final results. Unfinished searches can continue in another partial index built from the remaining leaves.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from softrec.functions.arrow import to_list_array
from softrec.operators.search.nodes import LEAF_SIZE, Block, filter_bitmaps
from softrec.operators.search.resident import InMemoryIndex
from softrec.runtime import materialize_observed

_BOX_BUDGET_FRACTION = 0.25
_MIN_LEAF_BYTES = 32 * LEAF_SIZE
# Limits the number of (search, block) pairs that a task holds in memory.
_VISIT_BATCH_SIZE = 2**19
_NO_LEAVES = pa.schema({"node": pa.int64(), "leaf": pa.int64()}).empty_table()


@dataclass(frozen=True)
class PartialIndex:
    """Broadcasts of the root page and, per block, the selected leaves and the remaining leaves' bounding boxes.

    ``chosen`` lists the leaves in this partial index. ``leaves`` also includes those of previous partial indexes,
    and ``details`` holds the item columns for all of them.
    """

    top: Broadcast
    blocks: Broadcast
    outlines: Broadcast
    details: tuple[Broadcast, ...]
    chosen: pa.Table
    leaves: pa.Table

    @classmethod
    def cut(
        cls,
        root: Broadcast,
        blocks: DataFrame,
        sample: pa.RecordBatch,
        max_bytes: int,
        after: PartialIndex | None = None,
    ) -> PartialIndex | None:
        """Build a partial index from a ``sample`` of searches with score thresholds. Return None if no leaf fits."""
        previous_leaves, previous_details = (
            (after.leaves, after.details) if after else (_NO_LEAVES, ())
        )
        selected_leaves, leaves_per_box = _choose_leaves(
            blocks, sample, max_bytes, previous_leaves
        )
        if not len(selected_leaves):
            return None
        covered_leaves = pa.concat_tables([previous_leaves, selected_leaves])

        def split_block(node: int, block: Block) -> Iterator[pa.RecordBatch]:
            included_leaves = _get_node_leaves(node, selected_leaves)
            remaining_leaves = np.setdiff1d(
                block.leaf_numbers, _get_node_leaves(node, covered_leaves)
            )
            serialized = dict.fromkeys(("payload", "details", "outline"))
            if len(included_leaves):
                sub_block = block.only(included_leaves)
                serialized.update(
                    payload=sub_block.without_details().dump(),
                    details=pickle.dumps(sub_block.details),
                )
            if len(remaining_leaves):
                serialized.update(
                    outline=block.outline(remaining_leaves, leaves_per_box).dump()
                )
            columns = {
                name: pa.array([value], pa.binary())
                for name, value in serialized.items()
            }
            yield pa.record_batch({"node": [node], **columns})

        rows = map_blocks(
            blocks,
            split_block,
            "node bigint, payload binary, details binary, outline binary",
        ).collect()
        payloads = {row.node: (bytes(row.payload), None) for row in rows if row.payload}
        outlines = {row.node: bytes(row.outline) for row in rows if row.outline}
        details = pa.concat_batches(
            [pickle.loads(row.details) for row in rows if row.details]
        )
        payloads, outlines, details = map(
            blocks.sparkSession.sparkContext.broadcast, (payloads, outlines, details)
        )
        return cls(
            root,
            payloads,
            outlines,
            (*previous_details, details),
            selected_leaves,
            covered_leaves,
        )

    def narrow(self, bitmaps_df: DataFrame) -> DataFrame:
        """Filter each ``owner``'s ``bitmaps`` to the selected leaves without a shuffle, dropping rows left empty."""
        selected_leaves = self.chosen
        owner_bitmaps = bitmaps_df.select("owner", "bitmaps")

        def filter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                bitmaps = filter_bitmaps(batch["bitmaps"], selected_leaves)
                rows = batch.select(["owner"]).append_column("bitmaps", bitmaps)
                yield rows.filter(pc.greater(bitmaps.value_lengths(), 0))

        return owner_bitmaps.mapInArrow(filter_batches, owner_bitmaps.schema)

    def search(
        self, searches: DataFrame, hits_type: ArrayType, beam_growth: int
    ) -> DataFrame:
        """Update ``hits`` (ids and scores) with items from the selected leaves that are not ``excluded``.

        ``is_open`` is true if a remaining leaf could improve the result. ``visited`` then lists blocks with no such leaf.
        """
        root = self.top
        blocks = self.blocks
        outlines = self.outlines
        passthrough_schema = searches.drop("excluded", "hits", "visited").schema

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = InMemoryIndex(root.value, blocks.value, beam_growth, outlines.value)
            chunk_size = math.ceil(
                _VISIT_BATCH_SIZE / len(blocks.value.keys() | outlines.value.keys())
            )
            for batch in batches:
                for start in range(0, len(batch), chunk_size):
                    chunk = batch[start : start + chunk_size]
                    yield from map(
                        index.with_progress,
                        index.search(chunk, passthrough_schema.names, chunk["hits"]),
                    )

        progress = StructType.fromDDL("is_open boolean, visited array<bigint>")
        return searches.mapInArrow(
            search_batches,
            StructType(
                [*passthrough_schema, StructField("hits", hits_type), *progress]
            ),
        )

    def with_details(self, results: DataFrame, hits_type: ArrayType) -> DataFrame:
        """Enrich ``hits`` from this and previous partial indexes with their item columns, without a shuffle."""
        details = self.details
        passthrough_schema = results.drop("hits").schema

        def enrich_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            item_details = pa.concat_batches([broadcast.value for broadcast in details])
            for batch in filter(len, batches):
                ids, scores = batch["hits"].flatten().flatten()
                items = item_details.take(
                    pc.index_in(ids, item_details[0])
                ).append_column("score", scores)
                hits = to_list_array(
                    items.to_struct_array(), batch["hits"].value_lengths().to_numpy()
                )
                yield batch.select(passthrough_schema.names).append_column("hits", hits)

        return results.mapInArrow(
            enrich_hits,
            StructType([*passthrough_schema, StructField("hits", hits_type)]),
        )


def map_blocks(
    blocks: DataFrame,
    func: Callable[[int, Block], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each node id and its deserialized block, without shuffling the blocks."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, payload, details in zip(*batch.columns, strict=True):
                yield from func(
                    node.as_py(),
                    Block.load(payload.as_py()).with_details(details.as_py()),
                )

    return blocks.select("node", "payload", "details").mapInArrow(
        process_batches, schema
    )


def _get_node_leaves(node: int, leaves: pa.Table) -> np.ndarray:
    return np.sort(leaves["leaf"].to_numpy()[leaves["node"].to_numpy() == node])


def _choose_leaves(
    blocks: DataFrame, sample: pa.RecordBatch, max_bytes: int, previous_leaves: pa.Table
) -> tuple[pa.Table, int]:
    """Select the unused leaves that the sampled searches scan most often or come closest to scanning.

    Return those leaves and the number of remaining leaves that share each bounding box.
    """

    def score_leaves(node: int, block: Block) -> Iterator[pa.RecordBatch]:
        n_leaves = len(block.leaf_numbers)
        n_opened = np.zeros(n_leaves, int)
        max_margin = np.full(n_leaves, -np.inf)
        for _, searches in block.chunks(sample):
            bounds = block.bounds(searches)
            is_full = np.isfinite(searches.floor[:, 0])
            n_opened += searches.opens(bounds, block.first_ranks).sum(axis=0)
            max_margin = np.fmax(
                max_margin,
                (bounds[is_full] - searches.floor[is_full]).max(
                    axis=0, initial=-np.inf
                ),
            )
        box_bytes = np.full(
            n_leaves, len(block.outline(block.leaf_numbers, 1).dump()) / n_leaves
        )
        leaf_stats = {
            "n_opened": n_opened,
            "lead": max_margin,
            "n_bytes": block.leaf_bytes(),
            "box_bytes": box_bytes,
        }
        leaves = pa.record_batch(
            {"node": np.full(n_leaves, node), "leaf": block.leaf_numbers, **leaf_stats}
        )
        yield leaves.filter(
            ~np.isin(block.leaf_numbers, _get_node_leaves(node, previous_leaves))
        )

    schema = "node bigint, leaf bigint, n_opened bigint, lead double, n_bytes bigint, box_bytes double"
    stats_df, metrics = materialize_observed(
        map_blocks(blocks, score_leaves, schema), box_bytes=F.sum("box_bytes")
    )
    leaves_per_box = math.ceil(
        metrics["box_bytes"] / (_BOX_BUDGET_FRACTION * max_bytes)
    )
    ranked_df = stats_df.orderBy(F.desc("n_opened"), F.desc("lead"), "node", "leaf")
    top_leaves = ranked_df.limit(math.ceil(max_bytes / _MIN_LEAF_BYTES)).toArrow()
    budget = max_bytes - metrics["box_bytes"] / leaves_per_box
    return (
        top_leaves.filter(top_leaves["n_bytes"].to_numpy().cumsum() <= budget).select(
            ["node", "leaf"]
        ),
        leaves_per_box,
    )
