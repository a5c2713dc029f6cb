"""Top-k item retrieval for a large number of searches, without a cross join of searches and items.

Spark partitions items into blocks by similarity, then recursively groups the blocks' bounding boxes into pages until a
single root remains. Each search is first shuffled to its most promising block to establish a score threshold
(``floor``), and then only to blocks whose bounding box allows a better score. Results are exact.

These shuffle rounds carry only ids and scores; the other item columns are joined once at the end. A small enough index
is broadcast instead, and each task runs the same traversal for its own searches. For a larger index, a few partial
indexes are broadcast in sequence, and only the searches they leave unfinished are shuffled to the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from softrec.functions.columns import estimate_size_bytes
from softrec.operators.joins import (
    NO_HOT_KEYS,
    HotKeys,
    KeySet,
    distinct_lookup,
    fits_broadcast,
    lookup,
)
from softrec.operators.search.excerpt import PartialIndex, map_blocks
from softrec.operators.search.nodes import Block, Page, to_bitmaps
from softrec.operators.search.ranking import TIE_TOLERANCE, merge_top_hits
from softrec.operators.search.resident import InMemoryIndex
from softrec.operators.search.tree import DEFAULT_LIMITS, IndexLimits, build_levels
from softrec.operators.search.visits import VisitHandler
from softrec.runtime import materialize, materialize_counted, materialize_observed

# Approximate bytes shuffled to send one search to the blocks and return its hits.
_SHUFFLED_BYTES_PER_LIST = 2048
_MIN_VISIT_BYTES = 512
_MAX_COLD_BLOCKS = 10_000


@dataclass(frozen=True)
class Exclusions:
    """Bitmaps of excluded items per ``owner``, as built by ``SearchIndex.pack``, and the owners that are hot keys."""

    bitmaps: DataFrame | None = None
    hot_owners: HotKeys = NO_HOT_KEYS

    def attach(self, visits: DataFrame) -> DataFrame:
        """Join each visit with the ``excluded`` bitmap for its owner and ``node``."""
        if self.bitmaps is None:
            return visits.withColumn("excluded", F.lit(None).cast("binary"))
        block_bitmaps = self.bitmaps.select("owner", F.inline("bitmaps"))
        return self.hot_owners.join(visits, block_bitmaps, ["owner", "node"], "left")

    def attach_all(self, searches: DataFrame, n_blocks: int) -> DataFrame:
        """Add an ``excluded`` map from block to bitmap to each search. The map size is bounded by the page size."""
        if self.bitmaps is None:
            return searches.withColumn(
                "excluded", F.lit(None).cast("map<bigint, binary>")
            )
        if n_blocks == 1:
            exclusion_maps = self.bitmaps.select(
                "owner", F.map_from_entries("bitmaps").alias("excluded")
            )
        else:
            by_owner = self.hot_owners.group(self.bitmaps, "owner")
            exclusion_maps = by_owner.agg(
                F.map_from_entries(F.flatten(F.collect_list("bitmaps"))).alias(
                    "excluded"
                )
            )
        return self.hot_owners.join(searches, exclusion_maps, ["owner"], "left")

    def only(self, owners: KeySet) -> Exclusions:
        """Filter the exclusions to the given owners to avoid shuffling other owners' bitmaps."""
        return (
            self
            if self.bitmaps is None
            else replace(self, bitmaps=owners.narrow(self.bitmaps, "owner"))
        )

    def within(self, partial_index: PartialIndex) -> Exclusions:
        """Filter the exclusions to a partial index, so each excluded item is shuffled for at most one such index."""
        return (
            self
            if self.bitmaps is None
            else replace(self, bitmaps=partial_index.narrow(self.bitmaps))
        )


_NO_EXCLUSIONS = Exclusions()


class SearchIndex:
    """A top-k search index over a DataFrame of items.

    ``items`` has a unique string id as its first column, an ``item`` column, and any other columns to include in hits.
    ``count`` is its row count. If it exceeds one block, it is read three times and should be materialized.
    """

    def __init__(
        self, items: DataFrame, count: int, limits: IndexLimits = DEFAULT_LIMITS
    ) -> None:
        self._id = items.columns[0]
        self._count = count
        self._limits = limits
        self._details = items.drop("item")
        self._hits_type, self._bare_hits_type = _hits_type(self._details), _hits_type(
            items.select(self._id)
        )
        levels, self._bytes = build_levels(items, count, limits)
        self._blocks, *self._pages = levels
        sc = items.sparkSession.sparkContext
        self._top = None
        self._resident = None
        if len(self._pages) <= 1 and self._bytes <= limits.broadcast_bytes:
            rows = (
                self._blocks.select("node", "payload", "details").toArrow().to_pylist()
            )
            self._resident = sc.broadcast(
                {row["node"]: (row["payload"], row["details"]) for row in rows}
            )
        if self._pages or self._resident is None:
            self._top = sc.broadcast(bytes(levels[-1].select("payload").first()[0]))

    @property
    def is_broadcast(self) -> bool:
        """Whether the whole index is broadcast, so searches run within their own partitions."""
        return self._resident is not None

    def pack(
        self,
        pairs: DataFrame,
        item_columns: DataFrame | None = None,
        aggregates: Sequence[Column] = (),
    ) -> DataFrame:
        """Encode (``owner``, item id) pairs as materialized rows of sparse ``bitmaps``, one bitmap per block.

        Each owner has one row per page, or several if its data is too large for one task. ``aggregates`` over
        additional ``item_columns`` are computed per row in the same pass. Pairs are deduplicated. ``pairs`` is read up
        to three times.
        """

        @F.arrow_udf("array<struct<node: bigint, excluded: binary>>")
        def encode_bitmaps(locations: pa.Array) -> pa.Array:
            return to_bitmaps(locations)

        locations = self._blocks.select(
            "node", F.posexplode("slots").alias("slot", self._id)
        )
        if item_columns is not None:
            locations = locations.join(item_columns, self._id, "left")
        located_pairs = distinct_lookup(
            pairs, locations, self._id, self._count, self._bytes
        )
        hot_owners = NO_HOT_KEYS
        if self._count > self._limits.block_rows:
            hot_owners = HotKeys.find(pairs, "owner")
        # Spark sorts these groups by the first key's 8-byte prefix. Ids often share a prefix, so lead with a hash.
        group_keys = (
            F.hash("owner").alias("prefix"),
            "owner",
            "lane",
            self._limits.parent(0).alias("page"),
        )
        grouped = hot_owners.gather(located_pairs, "owner", within="node").groupBy(
            *group_keys
        )
        bitmaps_df = grouped.agg(
            encode_bitmaps(F.collect_list(F.struct("node", "slot"))).alias("bitmaps"),
            *aggregates,
        )
        return materialize(bitmaps_df.drop("prefix", "lane", "page"))

    def search(
        self,
        searches: DataFrame,
        exclusions: Exclusions = _NO_EXCLUSIONS,
        sample_source: DataFrame | None = None,
    ) -> DataFrame:
        """Replace the ``search`` column with ``hits``: the top items' columns and ``score``, best first.

        Each search skips the items excluded for its ``owner``. Most searches run within their own partitions, so the
        input should already be repartitioned, by owner if present. ``sample_source`` is a DataFrame of similar
        searches that is cheaper to sample. It does not affect the results.
        """
        if not self._bytes:
            return searches.drop("search").withColumn(
                "hits", F.array().cast(self._hits_type)
            )
        if self.is_broadcast:
            return self._search_in_place(searches, exclusions)
        initial_state = {
            "hits": F.array().cast(self._bare_hits_type),
            "visited": F.array().cast("array<bigint>"),
        }
        if partial_index := self._excerpt_for(
            searches if sample_source is None else sample_source
        ):
            return self._search_excerpts_first(
                searches.withColumns(initial_state), exclusions, partial_index
            )
        searches_with_id = materialize(
            searches.withColumn("search_no", F.monotonically_increasing_id())
        )
        return self._completed(
            searches_with_id.withColumns(initial_state), exclusions, beam=1
        )

    def _excerpt_for(self, searches: DataFrame) -> PartialIndex | None:
        """Build a partial index for the searches, or return None if there are too few to justify the cost.

        Approximate searches never use one, because the hits they miss would then depend on the other searches.
        """
        limits = self._limits
        if len(self._pages) > 1 or not limits.broadcast_bytes:
            return None
        sample = (
            searches.select("search")
            .orderBy(F.rand(0))
            .limit(limits.sample_searches)
            .toArrow()["search"]
        )
        sample = sample.combine_chunks()
        if (
            len(sample) < max(limits.sample_searches, 1)
            or (sample.field("slack").to_numpy() > TIE_TOLERANCE).any()
        ):
            return None
        return PartialIndex.cut(
            self._top,
            self._blocks,
            self._with_final_floors(sample),
            limits.broadcast_bytes,
        )

    def _with_final_floors(self, sample: pa.StructArray) -> pa.RecordBatch:
        """Add each sampled search's final score threshold by scanning all blocks without exclusions."""
        columns = {
            "row": np.arange(len(sample)),
            "size": sample.field("size"),
            "search": sample,
        }
        visits = pa.record_batch(
            {**columns, "excluded": pa.nulls(len(sample), pa.binary())}
        )
        schema = StructType.fromDDL("row bigint, size int").add(
            "hits", self._bare_hits_type
        )

        def scan_block(_: int, block: Block) -> Iterator[pa.RecordBatch]:
            return block.without_details().scan(visits, ["row", "size"])

        results = map_blocks(self._blocks, scan_block, schema)
        hits = self._best(F.flatten(F.collect_list("hits")), "size")
        kth_hits = (
            results.groupBy("row", "size")
            .agg(F.get(hits, F.col("size") - 1).alias("hit"))
            .select("row", "hit.*")
        )
        _, floor_id, floor = (
            column.combine_chunks()
            for column in kth_hits.toArrow().sort_by("row").columns
        )
        return pa.record_batch({"search": sample, "floor": floor, "floor_id": floor_id})

    def _search_excerpts_first(
        self, searches: DataFrame, exclusions: Exclusions, index: PartialIndex
    ) -> DataFrame:
        growth = self._limits.beam_growth
        n_blocks = len(Page.load(self._top.value).children)
        updates = {
            "search": F.when(F.col("is_open"), F.col("search")),
            "search_no": F.monotonically_increasing_id(),
        }
        output_columns = searches.drop("search", "visited").columns
        completed_dfs = []
        active_exclusions = exclusions
        while index:
            results = index.search(
                active_exclusions.within(index).attach_all(searches, n_blocks),
                self._bare_hits_type,
                growth,
            )
            searches, metrics = materialize_observed(
                results.withColumns(updates), n_open=F.count_if("is_open")
            )
            completed_df = searches.filter(~F.col("is_open")).select(*output_columns)
            if len(self._details.columns) > 1:
                completed_df = index.with_details(completed_df, self._hits_type)
            completed_dfs.append(completed_df)
            if not metrics["n_open"]:
                return reduce(DataFrame.unionByName, completed_dfs)

            searches = materialize(searches.filter("is_open").drop("is_open"))
            if exclusions.bitmaps is not None:
                owners = searches.select("owner")
                active_exclusions = exclusions.only(
                    KeySet(owners, fits_broadcast(owners, metrics["n_open"]))
                )
            index = self._excerpt_after(index, searches, metrics["n_open"])
        # Skip the first two rounds: they establish a score threshold, which the partial indexes already provide.
        return reduce(
            DataFrame.unionByName,
            [
                *completed_dfs,
                self._completed(searches, active_exclusions, beam=growth**2),
            ],
        )

    def _excerpt_after(
        self, previous_index: PartialIndex, searches: DataFrame, n_open: int
    ) -> PartialIndex | None:
        """Build the next partial index for the ``n_open`` unfinished searches, or return None if not worth the cost."""
        limits = self._limits
        is_shuffle_cheaper = n_open * _SHUFFLED_BYTES_PER_LIST < limits.broadcast_bytes
        if is_shuffle_cheaper or len(previous_index.details) >= limits.max_excerpts:
            return None
        sample_df = (
            searches.select("search", *self._floors())
            .orderBy(F.rand(0))
            .limit(limits.sample_searches)
        )
        (sample,) = sample_df.toArrow().combine_chunks().to_batches()
        return PartialIndex.cut(
            self._top,
            self._blocks,
            sample,
            limits.broadcast_bytes,
            after=previous_index,
        )

    def _floors(self) -> tuple[Column, Column]:
        """Return the score and id of the k-th hit, or nulls while a search has fewer than k hits."""
        kth_hit = F.get("hits", F.col("search.size") - 1)
        return kth_hit["score"].alias("floor"), kth_hit[self._id].alias("floor_id")

    def _completed(
        self, searches: DataFrame, exclusions: Exclusions, beam: int
    ) -> DataFrame:
        """Complete the searches by shuffling them to the blocks.

        ``searches`` must be materialized and have a ``search_no``, the ``hits`` so far and the ``visited`` blocks.
        """
        results = self._with_details(self._search_in_waves(searches, exclusions, beam))
        completed_df = searches.drop("search", "hits", "visited").join(
            results, "search_no", "left"
        )
        return completed_df.drop("search_no").withColumn(
            "hits", F.coalesce("hits", F.array())
        )

    def _search_in_place(
        self, searches: DataFrame, exclusions: Exclusions
    ) -> DataFrame:
        root = self._top
        blocks = self._resident
        beam_growth = self._limits.beam_growth
        passthrough_schema = searches.drop("search").schema

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            index = InMemoryIndex(root and root.value, blocks.value, beam_growth)
            for batch in filter(len, batches):
                yield from index.search(batch, passthrough_schema.names)

        schema = StructType([*passthrough_schema, StructField("hits", self._hits_type)])
        return exclusions.attach_all(searches, len(blocks.value)).mapInArrow(
            search_batches, schema
        )

    def _search_in_waves(
        self, searches: DataFrame, exclusions: Exclusions, beam: int
    ) -> DataFrame:
        """Search in rounds with a widening beam, returning each ``search_no`` with its ``hits`` (ids and scores)."""
        owner_col = F.lit("").alias("owner") if exclusions.bitmaps is None else "owner"
        searches = searches.select("search_no", "search", owner_col, "hits", "visited")
        completed_dfs, active_exclusions = [], exclusions
        while True:
            searches, metrics = materialize_observed(
                self._wave(searches, beam, active_exclusions),
                n_open=F.count_if("is_open"),
            )
            completed_dfs.append(
                searches.filter(~F.col("is_open")).select("search_no", "hits")
            )
            if not metrics["n_open"]:
                return reduce(DataFrame.union, completed_dfs)
            searches = searches.filter("is_open").drop("is_open")
            beam = beam * self._limits.beam_growth
            owners = searches.select("owner")
            active_exclusions = exclusions.only(
                KeySet(owners, fits_broadcast(owners, metrics["n_open"]))
            )

    def _with_details(self, results: DataFrame) -> DataFrame:
        """Enrich the hits with their other item columns. Searches with no hits may be dropped."""
        if len(self._details.columns) == 1:
            return results
        hits = results.select("search_no", F.posexplode("hits").alias("place", "hit"))
        hits = hits.select("search_no", "place", "hit.*")
        ranked_hit = F.struct(
            "place", F.struct(*self._details.columns, "score").alias("hit")
        )
        details = KeySet(hits.select(self._id), is_small=False).narrow(
            self._details, self._id
        )
        hits_by_search = lookup(hits, details, self._id, self._count).groupBy(
            "search_no"
        )
        return hits_by_search.agg(
            F.sort_array(F.collect_list(ranked_hit))["hit"].alias("hits")
        )

    def _wave(
        self, searches: DataFrame, beam: int, exclusions: Exclusions
    ) -> DataFrame:
        """Run one search round, updating the hits from unvisited blocks within the beam.

        ``is_open`` is true if a block outside the beam could also improve the result.
        """
        scan_plans, n_visits, deferred_visits = self._descend(searches, beam)
        results = self._scan(scan_plans, n_visits, exclusions).filter(
            F.size("hits") > 0
        )

        # Merge hits up the tree level by level, so the number of hit lists collected is bounded by the page fan-out.
        hits, blocks = (F.flatten(F.collect_list(name)) for name in ("hits", "blocks"))
        for level in range(len(self._pages) - 1):
            by_parent = results.groupBy(
                "search_no", "size", self._limits.parent(level).alias("node")
            )
            results = by_parent.agg(self._best(hits, "size").alias("hits"))
        round_results = (
            results.unionByName(deferred_visits, allowMissingColumns=True)
            .unionByName(
                scan_plans.select("search_no", "blocks"), allowMissingColumns=True
            )
            .groupBy("search_no")
            .agg(
                hits.alias("new_hits"),
                blocks.alias("blocks"),
                F.max("position").alias("position"),
            )
        )
        updates = {
            "hits": self._best(
                F.coalesce(F.concat("hits", "new_hits"), "hits"), "search.size"
            ),
            "visited": F.concat("visited", "blocks"),
            "is_open": F.col("position").isNotNull(),
        }
        if deferred_visits.isEmpty():
            # This is the last round, so avoid shuffling the full search struct and the visited blocks.
            pruned_columns = {
                "search": F.struct("search.size"),
                "visited": F.array().cast("array<bigint>"),
            }
            searches = searches.withColumns(pruned_columns).drop("owner")
        updated_df = searches.join(
            round_results.hint("merge"), "search_no", "left"
        ).withColumns(updates)
        return updated_df.select(*searches.columns, "is_open")

    def _descend(
        self, searches: DataFrame, beam: int
    ) -> tuple[DataFrame, int, DataFrame]:
        """Route searches down the page tree. Return scan plans, their visit count and the visits outside the beam.

        A scan plan is a search with the unvisited ``blocks`` to scan under one page.
        """
        visits = searches.select(
            *searches.drop("hits").columns,
            "search.size",
            *self._floors(),
            F.lit(None).cast("bigint").alias("node"),
            F.lit(None).cast("bigint").alias("position"),
        )
        router = VisitHandler(Page, partial(Page.route, beam=beam), visits.schema)
        plan_schema = StructType(
            [*visits.schema, *StructType.fromDDL("blocks array<bigint>")]
        )
        root_handler, *handlers = [router] * (len(self._pages) - 1) + [
            VisitHandler(Page, partial(Page.plan, beam=beam), plan_schema)
        ]
        routed = root_handler.at_one_node(visits, self._top)
        within_beam = F.col("position") < beam
        levels = []
        for handler, pages in zip(handlers, reversed(self._pages[:-1]), strict=True):
            routed, n_visits = materialize_counted(routed)
            levels.append(routed)
            routed = handler.at_their_nodes(routed.filter(within_beam), n_visits, pages)
        scan_plans = routed.withColumn(
            "blocks", F.array_except("blocks", "visited")
        ).drop("visited", "node")
        scan_plans, metrics = materialize_observed(
            scan_plans, n_visits=F.sum(F.size("blocks"))
        )
        deferred_visits = (
            df.filter(~within_beam).select("search_no", "position")
            for df in (*levels, scan_plans)
        )
        deferred_visits = reduce(DataFrame.union, deferred_visits)
        return (
            scan_plans.filter(F.size("blocks") > 0).drop("position"),
            metrics["n_visits"] or 0,
            deferred_visits,
        )

    def _visits(self, scan_plans: DataFrame, exclusions: Exclusions) -> DataFrame:
        """Explode each scan plan into one row per ``node``, with its ``excluded`` bitmap.

        For a single-page index, the exclusions are joined before exploding.
        """
        cols = *scan_plans.drop("blocks").columns, F.explode("blocks").alias("node")
        if len(self._pages) > 1:
            return exclusions.attach(scan_plans.select(*cols))
        visits = exclusions.attach_all(
            scan_plans, len(Page.load(self._top.value).children)
        ).select(*cols, "excluded")
        return visits.withColumn("excluded", F.try_element_at("excluded", "node"))

    def _scan(
        self, scan_plans: DataFrame, n_visits: int, exclusions: Exclusions
    ) -> DataFrame:
        """Return the ``hits`` for each block visit. A block is shuffled only if its visits do not fit a broadcast."""
        visits = scan_plans.select(
            "search_no", "size", F.explode("blocks").alias("node")
        )
        schema = StructType([*visits.schema, StructField("hits", self._bare_hits_type)])
        scanner = VisitHandler(Block, partial(Block.scan, keep=visits.columns), schema)
        enriched_visits = self._visits(scan_plans, exclusions).drop("owner")
        block_rows = min(self._count, self._limits.block_rows)
        if (
            n_visits * _MIN_VISIT_BYTES >= self._bytes
            or not self._limits.broadcast_bytes
        ):
            return scanner.at_their_nodes(
                enriched_visits, n_visits, self._blocks, visits, block_rows
            )
        enriched_visits = materialize(enriched_visits)
        is_cold, n_cold = self._quiet_visits(enriched_visits)
        results = scanner.where_nodes_lie(enriched_visits.filter(is_cold), self._blocks)
        if n_hot := enriched_visits.count() - n_cold:
            hot_visits = enriched_visits.filter(~is_cold)
            results = results.union(
                scanner.at_their_nodes(
                    hot_visits, n_hot, self._blocks, node_rows=block_rows
                )
            )
        return results

    def _quiet_visits(self, visits: DataFrame) -> tuple[Column, int]:
        """Return a predicate and row count for the visits to the coldest blocks that together fit in one broadcast."""
        stats = visits.groupBy("node").agg(
            estimate_size_bytes(visits).alias("n_bytes"), F.count("*").alias("n_visits")
        )
        candidates = stats.orderBy("n_bytes", "node").limit(_MAX_COLD_BLOCKS).toArrow()
        cold_blocks = candidates.filter(
            candidates["n_bytes"].to_numpy().cumsum() <= self._limits.broadcast_bytes
        )
        return F.col("node").isin(cold_blocks["node"].to_pylist()), sum(
            cold_blocks["n_visits"].to_pylist()
        )

    def _best(self, hits: Column, size_col: str) -> Column:
        @F.arrow_udf(self._bare_hits_type)
        def merge_hits(hit_lists: pa.Array, sizes: pa.Array) -> pa.Array:
            return merge_top_hits(hit_lists, sizes)

        return merge_hits(hits, size_col)


def _hits_type(items: DataFrame) -> ArrayType:
    return ArrayType(StructType([*items.schema, StructField("score", DoubleType())]))
