"""Approximate nearest neighbour search using a kd-tree over a few Gaussian projections (Sun et al., 2014).

Gaussian projections are 2-stable: the squared projected distance is the true squared distance times a chi-square
variable. Each query scans leaves by increasing projected distance and verifies candidates on the original vectors. It
stops once a vector as close as its current k-th neighbour would very likely be projected closer than the next leaf.

The top levels of the tree partition the vectors into cells, and each task builds the subtree for its cell. A query
searches its home cell first, then only the cells that the stopping condition does not prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from softrec.functions.arrow import from_matrix, to_matrix
from softrec.llm.arrays import concat_ranges
from softrec.llm.frames import deduplicate_by_id
from softrec.llm.kd_tree import KdTree
from softrec.runtime import local_table, store, task_count

_LEAF_ROWS = 64
_SAMPLE_ROWS_PER_CELL = 8
_QUERY_BATCH_SIZE = 128
_PAIR_BATCH_SIZE = 4096
_HITS_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    confidence: float = 0.97,
    n_projections: int = 12,
    cell_values: int = 2**21,
    sample_rows: int = 2**17,
    seed: int = 0,
) -> DataFrame:
    """Find the ``k`` nearest vectors to each query by Euclidean distance, excluding the one with the query's id.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``, ``rank`` (one-based,
    ties broken by id), ``vec_id`` and the exact distance as ``score``. Each true neighbour is found with probability at
    least ``confidence``; 1 makes the search exact. The top-level tree is fitted on up to about ``sample_rows`` vectors,
    but all vectors are indexed. Each task loads about ``cell_values`` vector elements, and as many query elements.

    Vectors are dropped if they are null, empty or all zero, contain a null or non-finite value, or differ from the
    most common dimension. Rows with a null id are dropped and the rest are deduplicated by id. A query returns fewer
    than ``k`` rows only if there are fewer than ``k`` candidates.
    """
    if k < 1 or n_projections < 1 or not 0 < confidence <= 1:
        raise ValueError(
            "k and n_projections must be at least 1, and confidence above 0 and at most 1"
        )
    spark, points = vectors.sparkSession, _filter_valid_vectors(vectors)
    shape = (
        points.groupBy(F.size("embedding").alias("width"))
        .count()
        .orderBy(F.desc("count"), "width")
        .first()
    )
    if shape is None:
        return _rank_top_k(local_table(spark, [], _HITS_SCHEMA), k)
    dim, n_points = shape
    points, queries = (
        df.filter(F.size("embedding") == dim)
        for df in (points, _filter_valid_vectors(queries))
    )
    # Among duplicate vectors, only the k + 1 with the smallest ids can appear in any result.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    points = store(
        points.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )

    directions = np.random.default_rng(seed).standard_normal((dim, n_projections))
    search = _ProjectionSearch(
        directions, chi_square_quantile(confidence, n_projections), k
    )
    rows_per_cell = max(cell_values // dim, 1)
    sample = search.sample(points, sample_rows / n_points)
    n_cells = min(
        max(math.ceil(n_points / rows_per_cell), task_count(spark)),
        len(sample) // _SAMPLE_ROWS_PER_CELL,
    )
    index = _CellIndex(points, KdTree(sample, n_cells), search, rows_per_cell)

    queries = store(queries)
    home_cell_hits = store(
        _rank_top_k(
            index.search(queries.withColumn("bound", F.lit(math.inf)), at_home=True), k
        )
    )
    bounds = home_cell_hits.filter(F.col("rank") == k).selectExpr(
        "query_id AS vec_id", "score AS bound"
    )
    other_cell_hits = index.search(
        queries.join(bounds, "vec_id", "left").fillna({"bound": math.inf}),
        at_home=False,
    )
    return _rank_top_k(home_cell_hits.drop("rank").unionByName(other_cell_hits), k)


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the inverse CDF of the chi-square distribution by bisection."""

    def cdf(value: float) -> float:
        shapes = degrees_of_freedom / 2 + np.arange(200 + int(2 * value))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    if probability >= 1:
        return math.inf
    low, high = 0.0, 3.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = deduplicate_by_id(df, "vec_id", "embedding").filter(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    is_float32 = dict(df.dtypes)["embedding"] == "array<float>"
    return (
        valid_df
        if is_float32
        else valid_df.withColumn("embedding", F.col("embedding").cast("array<double>"))
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _ProjectionSearch:
    """Random projection search within one cell, using a chi-square quantile for early stopping."""

    directions: np.ndarray
    quantile: float
    k: int

    def project(self, rows: pa.RecordBatch | pa.Table) -> np.ndarray:
        return to_matrix(rows["embedding"]) @ self.directions

    def squared_radius(self, bounds: np.ndarray) -> np.ndarray:
        """Return, for each distance bound, the squared projected distance beyond which the search can stop."""
        return (
            np.full(len(bounds), math.inf)
            if math.isinf(self.quantile)
            else self.quantile * bounds**2
        )

    def sample(self, points: DataFrame, fraction: float) -> np.ndarray:
        """Return the projections of a deterministic sample of the points."""

        def project_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield pa.record_batch({"point": from_matrix(self.project(batch))})

        sampled = points.filter(
            F.pmod(F.xxhash64("vec_id"), F.lit(2**52)) < fraction * 2**52
        )
        projections = sampled.mapInArrow(
            project_batches, "point array<double>"
        ).toArrow()["point"]
        return to_matrix(projections).reshape(
            len(projections), self.directions.shape[1]
        )

    def in_cell(self, points: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top-k hits among ``points``, limited to distances within its ``bound``."""
        projected = self.project(points)
        tree = KdTree(projected, math.ceil(len(points) / _LEAF_ROWS))
        leaves = tree.leaf_of(projected)
        order = np.argsort(leaves)
        cell = (
            points.take(order).combine_chunks(),
            projected[order],
            np.bincount(leaves, minlength=len(tree.lower)),
        )
        query_batches = queries.combine_chunks().to_batches(_QUERY_BATCH_SIZE)
        return pa.Table.from_batches(
            [self._incremental(tree, *cell, batch) for batch in query_batches]
        )

    def _incremental(
        self,
        tree: KdTree,
        points: pa.Table,
        projected_points: np.ndarray,
        leaf_sizes: np.ndarray,
        queries: pa.RecordBatch,
    ) -> pa.RecordBatch:
        """Search a batch of queries in lockstep, each scanning leaves nearest first until it can stop."""
        point_ids = points["vec_id"].to_numpy()
        vectors = to_matrix(points["embedding"])
        leaf_starts = np.cumsum(leaf_sizes)
        leaf_starts -= leaf_sizes
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = to_matrix(queries["embedding"]).astype(np.float64)
        projected_queries = self.project(queries)
        bounds = queries["bound"].to_numpy().copy()
        sq_leaf_distances = tree.squared_gaps(projected_queries)
        tolerance = _rounding_tolerance(projected_queries)
        top_k = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
        for leaves in np.argsort(sq_leaf_distances, axis=1).T:
            sq_radius = self.squared_radius(bounds) + tolerance
            active = np.flatnonzero(
                sq_leaf_distances[np.arange(len(leaves)), leaves] <= sq_radius
            )
            if not len(active):
                break
            sizes = leaf_sizes[leaves[active]]
            query_rows = np.repeat(active, sizes)
            point_rows = concat_ranges(leaf_starts[leaves[active]], sizes)
            is_candidate = (
                _squared_distances(
                    projected_queries, query_rows, projected_points, point_rows
                )
                <= sq_radius[query_rows]
            )
            is_candidate &= point_ids[point_rows] != query_ids[query_rows]
            query_rows = query_rows[is_candidate]
            point_rows = point_rows[is_candidate]
            scores = np.sqrt(
                _squared_distances(query_vectors, query_rows, vectors, point_rows)
            )
            if (within_bound := scores <= bounds[query_rows]).any():
                top_k = self._merge(
                    top_k,
                    (
                        query_rows[within_bound],
                        point_ids[point_rows[within_bound]],
                        scores[within_bound],
                    ),
                    bounds,
                )
        return pa.record_batch(
            {"query_id": query_ids[top_k[0]], "vec_id": top_k[1], "score": top_k[2]}
        )

    def _merge(self, top_k: tuple, new_hits: tuple, bounds: np.ndarray) -> tuple:
        """Keep the top-k (query, id, score) hits per query, tightening ``bounds`` in place for queries with k hits."""
        query_rows, point_ids, scores = map(np.concatenate, zip(top_k, new_hits))
        order = np.lexsort((point_ids, scores, query_rows))
        ranks = concat_ranges(1, np.bincount(query_rows))
        kth_indices = order[ranks == self.k]
        top_k_indices = order[ranks <= self.k]
        bounds[query_rows[kth_indices]] = scores[kth_indices]
        return (
            query_rows[top_k_indices],
            point_ids[top_k_indices],
            scores[top_k_indices],
        )


class _CellIndex:
    """Points partitioned by cell. Cells with too many points or queries are salted into tiles of bounded size."""

    def __init__(
        self, points: DataFrame, tree: KdTree, search: _ProjectionSearch, cell_rows: int
    ) -> None:
        self._tree = tree
        self._search = search
        self._cell_rows = cell_rows
        self._points = store(self._routed(points, at_home=True))
        self._point_parts = store(self._parts(self._points, "point_parts"))

    def search(self, queries: DataFrame, at_home: bool) -> DataFrame:
        """Search each query's home cell if ``at_home``, otherwise all other cells not pruned by its ``bound``."""
        routed_queries = store(self._routed(queries, at_home))
        search = self._search
        # Safe to broadcast: there is one row per cell, and the sample size bounds the number of cells.
        salt_counts = F.broadcast(
            self._point_parts.join(self._parts(routed_queries, "query_parts"), "cell")
        )

        def group_by_tile(
            df: DataFrame, salt_col: str, other_salt_col: str
        ) -> GroupedData:
            salted = df.join(salt_counts, "cell").withColumn(
                salt_col, F.pmod(F.xxhash64("vec_id", F.lit(salt_col)), salt_col)
            )
            replicated = salted.withColumn(
                other_salt_col,
                F.explode(F.sequence(F.lit(0), F.col(other_salt_col) - 1)),
            )
            return replicated.groupBy("cell", "point_parts", "query_parts")

        tiles = group_by_tile(self._points, "point_parts", "query_parts").cogroup(
            group_by_tile(routed_queries, "query_parts", "point_parts")
        )
        return tiles.applyInArrow(
            lambda tile_points, tile_queries: search.in_cell(tile_points, tile_queries),
            _HITS_SCHEMA,
        )

    def _parts(self, df: DataFrame, output_col: str) -> DataFrame:
        n_salts = F.greatest(F.round(F.count("*") / self._cell_rows), F.lit(1)).cast(
            "long"
        )
        return df.groupBy("cell").agg(n_salts.alias(output_col))

    def _routed(self, df: DataFrame, at_home: bool) -> DataFrame:
        tree, search = self._tree, self._search

        def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                projected = search.project(batch)
                home_cells = tree.leaf_of(projected)
                if at_home:
                    yield batch.append_column("cell", pa.array(home_cells))
                    continue
                sq_radius = search.squared_radius(
                    batch["bound"].to_numpy()
                ) + _rounding_tolerance(projected)
                chunk_size = max(_PAIR_BATCH_SIZE // len(tree.lower), 1)
                for chunk in (
                    slice(start, start + chunk_size)
                    for start in range(0, len(batch), chunk_size)
                ):
                    should_probe = (
                        tree.squared_gaps(projected[chunk]) <= sq_radius[chunk, None]
                    )
                    should_probe[np.arange(len(should_probe)), home_cells[chunk]] = (
                        False
                    )
                    query_rows, cells = np.nonzero(should_probe)
                    yield batch[chunk].take(query_rows).append_column(
                        "cell", pa.array(cells)
                    )

        return df.mapInArrow(
            assign_cells, df.withColumn("cell", F.lit(0).cast("long")).schema
        )


def _squared_distances(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    sq_distances = np.empty(len(left_rows))
    for chunk in (
        slice(start, start + _PAIR_BATCH_SIZE)
        for start in range(0, len(sq_distances), _PAIR_BATCH_SIZE)
    ):
        differences = left[left_rows[chunk]] - right[right_rows[chunk]]
        sq_distances[chunk] = np.square(differences, out=differences).sum(axis=1)
    return sq_distances


def _rounding_tolerance(projected: np.ndarray) -> np.ndarray:
    """Return a tolerance so identical vectors still match when their projections differ by floating-point error."""
    return 1e-20 * np.square(projected).sum(axis=1)
