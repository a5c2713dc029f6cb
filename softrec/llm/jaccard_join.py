"""Exact Jaccard self-join of documents on word shingles, using a grouped prefix join (Bouros et al., 2012).

Shingles are sorted by ascending frequency, and two sets can only match if their prefixes overlap. Sets with the same
prefix and size form a group. Group pairs are filtered by prefix and size before being expanded to member pairs, which
are verified by their exact overlap.

Candidate pairs are never materialized as rows. Each group is assigned a blocking key, or hub: the shingle in its prefix
that occurs in the most prefixes. Hubs are split into blocks of bounded size, and a task joins two blocks (a tile) whose
hubs have overlapping prefixes. Each pair of sets belongs to one tile, which emits only a link count and a component
label per set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.llm.arrays import find_equal_runs, concat_ranges, rebatch_by_key
from softrec.llm.components import connected_components
from softrec.llm.frames import (
    skew_safe_left_join,
    deduplicate_by_id,
    select_doc_texts,
    with_group_aggregates,
)
from softrec.llm.shingles import build_shingle_sets
from softrec.operators.joins import HotKeys
from softrec.runtime import store, task_count

# Each set counts as at least this many shingles when sizing blocks, which also bounds the number of sets per block.
_MIN_WEIGHT = 512
_SHINGLES_PER_MATMUL = 2048
_SETS_PER_CHUNK = 256
_TILES_PER_SALT = 16
# Caps the broadcast list of hot blocks. Blocks past the cap are still fully joined, but replicated by a single task.
_MAX_HOT_BLOCKS = 100_000
_LEFT, _RIGHT, _BOTH = range(3)
_EDGES_SCHEMA = "member long, root long, n_links long"


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 75,
    block_shingles: int = 2**19,
    count_links: bool = True,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have a Jaccard similarity of at least ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the document's connected component) and
    ``n_links`` (the number of other documents it matches). Other input columns are ignored. Text is tokenized on
    ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash. A text with too few words becomes
    one shingle, null and empty texts have no shingles and match nothing, and long texts are never truncated. Rows
    with a null ID are dropped, rows sharing an ID are deduplicated, and empty input returns an empty result.
    ``block_shingles`` only controls task size and does not affect the result.

    Counting links requires verifying every candidate pair of distinct sets. With ``count_links=False``, ``n_links`` is
    omitted and already connected blocks are not compared, so a very large near-duplicate cluster takes linear time.
    """
    if not 0 < min_percent <= 100 or shingle_words < 1:
        raise ValueError(
            "min_percent must be from 1 to 100, and shingle_words at least 1"
        )
    sets_df = build_shingle_sets(
        select_doc_texts(deduplicate_by_id(docs)), shingle_words, min_percent
    )
    sets_df = store(_with_digests(sets_df, min_percent))
    candidates_df = sets_df.filter("n_shared > 0").select("doc_id", "twins")
    membership_df = store(
        with_group_aggregates(
            candidates_df,
            ["twins"],
            "doc_id",
            member=(F.min, "doc_id"),
            copies=(F.sum, F.lit(1)),
        )
    )
    members_df = store(
        membership_df.filter("doc_id = member")
        .join(sets_df, "doc_id")
        .drop("doc_id", "twins")
    )

    blocks = _CandidateBlocks.gather(members_df, min_percent, block_shingles)
    links_df = blocks.links() if count_links else _find_spanning_edges(blocks)
    components_df = (
        links_df.groupBy("member")
        .agg(F.sum("n_links").alias("n_links"))
        .join(_assign_components(links_df), "member")
    )
    clusters_df = sets_df.join(
        skew_safe_left_join(membership_df, store(components_df), "member", "doc_id"),
        "doc_id",
        "left",
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component, member, doc_id) AS component_id",
        "coalesce(n_links, 0) + coalesce(copies - 1, 0) AS n_links",
    )
    return clusters_df if count_links else clusters_df.drop("n_links")


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest ID in each ``near_duplicate_classes`` cluster, preserving all columns."""
    clusters_df = near_duplicate_classes(
        docs, shingle_words, min_percent, count_links=False
    )
    duplicates_df = store(clusters_df.filter("doc_id != component_id").select("doc_id"))
    return deduplicate_by_id(docs).join(duplicates_df, "doc_id", "left_anti")


def _with_digests(sets_df: DataFrame, percent: int) -> DataFrame:
    """Add ``n_shared``, ``n_prefix`` (shared shingles in the prefix), and the ``group`` and ``twins`` digests.

    Sets with the same ``twins`` digest, such as exact duplicates, match each other and differ only in shingles unique
    to one document. They have identical links, so a single member can represent them all.
    """
    size, n_shared = F.col("size"), F.size("shared")
    n_prefix = F.greatest(
        n_shared - F.expr(f"(size * {percent} + 99) div 100") + 1, F.lit(0)
    ).cast("int")
    id_if_below_threshold = F.when(
        100 * n_shared < percent * (2 * size - n_shared), F.col("doc_id")
    )
    return sets_df.withColumns(
        {
            "n_shared": n_shared,
            "n_prefix": n_prefix,
            "group": _digest(size, F.slice("shared", 1, n_prefix)),
            "twins": _digest(size, F.col("shared"), id_if_below_threshold),
        }
    )


def _digest(*cols: Column) -> Column:
    """Return a 128-bit hash of the given columns."""
    return F.concat_ws(
        "-", *(F.hex(F.xxhash64(F.lit(seed), *cols)) for seed in range(2))
    )


@dataclass(frozen=True)
class _CandidateBlocks:
    """Candidate ``members``, each with its blocking key (``hub``), and the hub pairs to compare."""

    members: DataFrame
    hub_pairs: DataFrame
    percent: int
    block_shingles: int

    @classmethod
    def gather(
        cls, members_df: DataFrame, percent: int, block_shingles: int
    ) -> _CandidateBlocks:
        """Group members by prefix and size, and assign a hub to each group with a shingle found in several prefixes."""
        groups_df = members_df.groupBy(
            "group",
            "size",
            "n_shared",
            F.slice("shared", 1, "n_prefix").alias("prefix"),
        ).count()
        postings_df = store(
            groups_df.select(
                "*", F.posexplode("prefix").alias("place", "shingle")
            ).drop("prefix")
        )
        shared_postings_df = store(
            with_group_aggregates(
                postings_df,
                ["shingle"],
                "group",
                "n_holders > 1",
                n_holders=(F.sum, "count"),
            )
        )
        hubs_df = store(
            shared_postings_df.groupBy("group").agg(
                F.max(F.struct("n_holders", "shingle"))["shingle"].alias("hub")
            )
        )
        assigned_df = store(
            skew_safe_left_join(members_df, hubs_df, "group", "member").filter(
                "hub IS NOT NULL"
            )
        )
        return cls(
            assigned_df,
            store(
                _find_candidate_hub_pairs(
                    shared_postings_df.join(hubs_df, "group"), percent
                )
            ),
            percent,
            block_shingles,
        )

    @cached_property
    def _sizes(self) -> DataFrame:
        weight = F.sum(F.greatest("n_shared", F.lit(_MIN_WEIGHT)))
        return store(
            self.members.groupBy("hub").agg(
                F.ceil(weight / self.block_shingles).alias("n_blocks")
            )
        )

    @cached_property
    def _sized_pairs(self) -> DataFrame:
        pairs_df = self.hub_pairs.join(self._sizes.toDF("left", "left_blocks"), "left")
        return store(pairs_df.join(self._sizes.toDF("right", "right_blocks"), "right"))

    def links(self, first_blocks_only: bool = False) -> DataFrame:
        """Find links by joining all candidate block pairs, or only those that include the first block of a hub."""
        block_key = F.struct(
            "hub", F.pmod(F.xxhash64("member"), "n_blocks").alias("block")
        )
        blocks_df = skew_safe_left_join(
            self.members, self._sizes, "hub", "member"
        ).withColumn("block", block_key)
        assignments_df = store(
            _assign_blocks_to_tiles(self._sized_pairs, first_blocks_only)
        )
        tiles_df = _find_hot_blocks(assignments_df).join(
            blocks_df, assignments_df, ["block"], "inner"
        )
        tiles_df = (
            tiles_df.drop("hub", "block", "n_blocks")
            .repartition("tile")
            .sortWithinPartitions("tile")
        )
        return store(
            tiles_df.mapInArrow(
                partial(_join_tiles, percent=self.percent), _EDGES_SCHEMA
            )
        )

    def unsettled(self, initial_links_df: DataFrame) -> _CandidateBlocks | None:
        """Return the candidates left to compare after the first-block pass, when only components are needed.

        Each multi-block hub is split into its largest component and the remaining members. Pairs of parts already
        known to be in the same component are skipped. Returns None if the first pass covered every block pair.
        """
        pairs_df = self._sized_pairs.filter("left_blocks > 1 AND right_blocks > 1")
        if pairs_df.isEmpty():
            return None
        members_df = self.members.join(
            _assign_components(initial_links_df), "member", "left"
        )
        largest_components_df = (
            members_df.groupBy("hub", "component")
            .count()
            .groupBy("hub")
            .agg(F.max(F.struct("count", "component")))
        )
        members_df = skew_safe_left_join(
            members_df,
            store(largest_components_df.toDF("hub", "main")),
            "hub",
            "member",
        )
        members_df = members_df.withColumn(
            "settled", F.expr("if(component = main.component, component, NULL)")
        )
        members_df = store(
            members_df.withColumn("part", F.xxhash64("hub", F.col("settled").isNull()))
        )
        parts_df = store(members_df.select("hub", "part", "settled").distinct())
        for side in ("left", "right"):
            pairs_df = pairs_df.join(
                parts_df.toDF(side, f"{side}_part", f"{side}_settled"), side
            )
        pairs_df = pairs_df.filter(
            "(left_settled = right_settled) IS NOT TRUE"
        ).selectExpr(
            "least(left_part, right_part) AS left",
            "greatest(left_part, right_part) AS right",
        )
        rekeyed_df = members_df.withColumn("hub", F.col("part")).select(
            self.members.columns
        )
        return replace(self, members=rekeyed_df, hub_pairs=pairs_df.distinct())


def _find_spanning_edges(blocks: _CandidateBlocks) -> DataFrame:
    """Return enough edges to recover the connected components of the full similarity graph."""
    initial_links_df = blocks.links(first_blocks_only=True)
    remaining_blocks = blocks.unsettled(initial_links_df)
    return (
        initial_links_df
        if remaining_blocks is None
        else initial_links_df.union(remaining_blocks.links())
    )


def _assign_components(links_df: DataFrame) -> DataFrame:
    edges_df = links_df.filter("member != root").selectExpr(
        "member AS node", "root AS other"
    )
    return connected_components(edges_df).withColumnRenamed("node", "member")


def _find_candidate_hub_pairs(postings_df: DataFrame, percent: int) -> DataFrame:
    """Return the hub pairs with a common prefix shingle that passes the positional filter.

    The intersection of two sets can only contain their first common shingle and the shingles after it.
    """
    bounds_df = postings_df.groupBy("shingle", "hub").agg(
        F.min("size").alias("size"),
        F.max(F.col("n_shared") - F.col("place")).alias("rest"),
    )
    bounds_df = store(
        bounds_df.select("shingle", F.struct("hub", "size", "rest").alias("left"))
    )
    pairs_df = bounds_df.join(
        bounds_df.withColumnRenamed("left", "right"), "shingle"
    ).filter("left.hub <= right.hub")
    positional_filter = (100 + percent) * F.least(
        "left.rest", "right.rest"
    ) >= percent * F.expr("left.size + right.size")
    return (
        pairs_df.filter(positional_filter)
        .selectExpr("left.hub AS left", "right.hub AS right")
        .distinct()
    )


def _assign_blocks_to_tiles(
    hub_pairs_df: DataFrame, first_blocks_only: bool
) -> DataFrame:
    """Expand hub pairs into tiles, with one row per side, or a single row for a block paired with itself."""

    def explode_blocks(df: DataFrame, side: str, n_blocks: Column) -> DataFrame:
        exploded_df = df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), n_blocks - 1))
        )
        return exploded_df.withColumn(side, F.struct(F.col(side).alias("hub"), "block"))

    left_blocks_df = explode_blocks(
        hub_pairs_df, "left", F.col("left_blocks")
    ).repartition("left", "right")
    n_right_blocks = F.when(
        F.lit(first_blocks_only) & (F.col("left.block") > 0), 1
    ).otherwise(F.col("right_blocks"))
    block_pairs_df = explode_blocks(left_blocks_df, "right", n_right_blocks).filter(
        "left <= right"
    )
    tiles_df = block_pairs_df.selectExpr(
        "left",
        "right",
        "posexplode(array_distinct(array(left, right))) AS (side, block)",
    )
    side = F.when(F.col("left") == F.col("right"), _BOTH).otherwise(F.col("side"))
    return tiles_df.select(
        F.xxhash64("left", "right").alias("tile"), side.alias("side"), "block"
    )


def _find_hot_blocks(assignments_df: DataFrame) -> HotKeys:
    """Find blocks assigned to so many tiles that their replication should be spread across tasks."""
    n_salts = F.least(
        F.ceil(F.count("*") / _TILES_PER_SALT),
        F.lit(task_count(assignments_df.sparkSession)),
    ).cast("int")
    salt_counts_df = assignments_df.groupBy(F.col("block").alias("hot_key")).agg(
        n_salts.alias("n_lanes")
    )
    return HotKeys(
        salt_counts_df.filter("n_lanes > 1")
        .orderBy(F.desc("n_lanes"), "hot_key")
        .limit(_MAX_HOT_BLOCKS)
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", _SETS_PER_CHUNK):
        shingle_sets = _ShingleSets(batch, percent)
        sides = batch["side"].to_numpy()
        ids = batch["member"].to_numpy()
        copy_counts = batch["copies"].to_numpy()
        roots, n_links = ids.copy(), np.zeros_like(ids)
        for start, length in zip(*find_equal_runs(batch["tile"].to_numpy())):
            rows = np.arange(start, start + length)
            adjacency = shingle_sets.links(rows, sides[rows])
            n_links[rows], roots[rows] = np.einsum(
                "ij,j->i", adjacency, copy_counts[rows]
            ), _find_component_roots(ids[rows], adjacency)
        yield pa.record_batch(
            {"member": ids, "root": roots, "n_links": n_links}
        ).filter(pa.array(n_links > 0))


class _ShingleSets:
    """The shingle sets in a batch of tiles, indexed by row."""

    def __init__(self, batch: pa.RecordBatch, percent: int) -> None:
        self._percent = percent
        self._groups = batch["group"].dictionary_encode().indices.to_numpy()
        self._sizes = batch["size"].to_numpy()
        self._n_prefix = batch["n_prefix"].to_numpy()
        self._shingles = batch["shared"].values.to_numpy()
        offsets = batch["shared"].offsets.to_numpy()
        self._starts = offsets[:-1]
        self._n_shared = np.diff(offsets)

    def links(self, rows: np.ndarray, sides: np.ndarray) -> np.ndarray:
        """Build a tile's adjacency matrix by filtering group pairs, then verifying their member pairs."""
        left = np.flatnonzero(sides != _RIGHT)
        right = np.flatnonzero(sides != _LEFT)
        candidates = self._candidates(rows[left], rows[right])
        left_mask = candidates.any(axis=1)
        right_mask = candidates.any(axis=0)
        left = left[left_mask]
        right = right[right_mask]
        candidates = candidates[left_mask][:, right_mask]
        intersection_sizes = self._overlaps(rows[left], rows[right], self._n_shared)
        union_sizes = (
            self._sizes[rows[left], None]
            + self._sizes[rows[right]]
            - intersection_sizes
        )
        adjacency = np.zeros((len(rows), len(rows)), bool)
        adjacency[np.ix_(left, right)] = candidates & (
            100 * intersection_sizes >= self._percent * union_sizes
        )
        np.fill_diagonal(adjacency, False)
        return adjacency | adjacency.T

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the member pairs whose groups pass the prefix and size filters."""
        (left, left_group), (right, right_group) = self._one_per_group(
            left
        ), self._one_per_group(right)
        sizes = self._sizes[left, None], self._sizes[right]
        size_mask = 100 * np.minimum(*sizes) >= self._percent * np.maximum(*sizes)
        return (size_mask & (self._overlaps(left, right, self._n_prefix) > 0))[
            left_group
        ][:, right_group]

    def _one_per_group(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, group_indices = np.unique(
            self._groups[rows], return_index=True, return_inverse=True
        )
        return rows[first_indices], group_indices

    def _overlaps(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Count pairwise overlaps among each set's first ``lengths`` shingles by multiplying incidence matrices."""
        rows = np.concatenate([left, right])
        shingles = self._shingles[concat_ranges(self._starts[rows], lengths[rows])]
        order = np.argsort(shingles)
        set_indices = np.repeat(np.arange(len(rows)), lengths[rows])[order]
        run_starts, run_lengths = find_equal_runs(shingles[order])
        overlaps = np.zeros((len(left), len(right)), np.int64)
        for chunk_start in range(0, len(run_starts), _SHINGLES_PER_MATMUL):
            counts = run_lengths[chunk_start : chunk_start + _SHINGLES_PER_MATMUL]
            columns = np.repeat(np.arange(len(counts)), counts)
            incidence = np.zeros((len(rows), len(counts)), np.float32)
            incidence[
                set_indices[run_starts[chunk_start] :][: len(columns)], columns
            ] = 1
            overlaps += (incidence[: len(left)] @ incidence[len(left) :].T).astype(
                np.int64
            )
        return overlaps


def _find_component_roots(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest ID in each node's connected component, using breadth-first search."""
    roots = ids.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(ids):
        frontier = np.array([start]) if unvisited[start] else ()
        while len(frontier):
            roots[frontier], unvisited[frontier] = ids[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
