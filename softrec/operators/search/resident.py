"""In-memory search of a full or partial index that is small enough to load in every task."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from softrec.functions.arrow import list_parent_indices, to_list_array
from softrec.operators.search.nodes import Block, Node, Page
from softrec.operators.search.ranking import merge_top_hits


class InMemoryIndex:
    """A root node and its blocks. Each round visits the same nodes as the shuffle-based search in ``SearchIndex``.

    For a partial index, ``outlines`` holds the bounding boxes of the leaves missing from ``blocks``.
    """

    def __init__(
        self,
        root_payload: bytes | None,
        blocks: Mapping[int, tuple[bytes, bytes | None]],
        beam_growth: int,
        outlines: Mapping[int, bytes] | None = None,
    ) -> None:
        self._blocks = {
            node: Block.load(payload).with_details(details)
            for node, (payload, details) in blocks.items()
        }
        self._page = Page.load(root_payload) if root_payload else None
        self._outlines = {
            node: Node.load(payload) for node, payload in (outlines or {}).items()
        }
        self._beam_growth = beam_growth

    def search(
        self,
        batch: pa.RecordBatch,
        keep: list[str],
        prior_hits: pa.ListArray | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Yield each search's ``keep`` columns and ``hits``. The ``excluded`` column maps each block to a bitmap.

        If the root is a page, ``prior_hits`` from other leaves are merged into the results.
        """
        indexed = pa.record_batch(
            {"row": np.arange(len(batch)), "search": batch["search"]}
        )
        if self._page is None:
            (node,) = self._blocks
            hits = pa.concat_arrays(
                [
                    result["hits"]
                    for result in self._visit(node, indexed, batch["excluded"])
                ]
            )
        else:
            hits = self._in_waves(indexed, batch["excluded"], prior_hits)
        yield batch.select(keep).append_column("hits", hits)

    def with_progress(self, results: pa.RecordBatch) -> pa.RecordBatch:
        """Add ``is_open`` (a missing leaf could improve the result) and ``visited`` (blocks an open search can skip)."""
        indexed = pa.record_batch(
            {"row": np.arange(len(results)), "search": results["search"]}
        )
        routed = pa.concat_batches(
            self._page.route(
                _with_score_thresholds(indexed, results["hits"]),
                len(self._page.children),
            )
        )
        rows = routed["row"].to_numpy()
        nodes = routed["node"].to_numpy()
        needs_visit = np.zeros(len(routed), bool)
        for node in self._outlines.keys() & np.unique(nodes).tolist():
            needs_visit[nodes == node] = self._outlines[node].could_improve(
                routed.filter(nodes == node)
            )
        is_open = np.bincount(rows[needs_visit], minlength=len(results)) > 0
        can_skip = is_open[rows] & ~needs_visit
        visited = to_list_array(
            pa.array(nodes[can_skip]),
            np.bincount(rows[can_skip], minlength=len(results)),
        )
        return results.append_column("is_open", pa.array(is_open)).append_column(
            "visited", visited
        )

    def _in_waves(
        self,
        searches: pa.RecordBatch,
        excluded: pa.MapArray,
        prior_hits: pa.ListArray | None,
    ) -> pa.ListArray:
        empty_hits = (
            next(iter(self._blocks.values()))
            .details[:0]
            .append_column("score", pa.array([], pa.float64()))
        )
        hits = to_list_array(empty_hits.to_struct_array(), np.zeros(len(searches), int))
        if prior_hits is not None:
            hits = prior_hits.cast(hits.type)
        unvisited = {node: np.ones(len(searches), bool) for node in self._blocks}
        active_rows, beam = np.arange(len(searches)), 1
        while len(active_rows):
            routed = pa.concat_batches(
                self._page.route(
                    _with_score_thresholds(searches, hits).take(active_rows), beam
                )
            )
            rows = routed["row"].to_numpy()
            nodes = routed["node"].to_numpy()
            in_beam = routed["position"].to_numpy() < beam
            results = [searches.select(["row"]).append_column("hits", hits)]
            for node in np.intersect1d(nodes[in_beam], list(self._blocks)).tolist():
                pending = np.flatnonzero(
                    in_beam & (nodes == node) & unvisited[node][rows]
                )
                unvisited[node][rows[pending]] = False
                results += (
                    self._visit(node, routed.take(pending), excluded)
                    if len(pending)
                    else ()
                )
            hits = _merge_hits(
                pa.concat_batches(results), searches["search"].field("size")
            )
            active_rows = rows[~in_beam]
            beam = beam * self._beam_growth
        return hits

    def _visit(
        self, node: int, visits: pa.RecordBatch, excluded: pa.MapArray
    ) -> Iterator[pa.RecordBatch]:
        bitmaps = pc.map_lookup(
            excluded.take(visits["row"]), pa.scalar(node, pa.int64()), "first"
        )
        return self._blocks[node].scan(
            visits.append_column("excluded", bitmaps), ["row"]
        )


def _with_score_thresholds(
    searches: pa.RecordBatch, hits: pa.ListArray
) -> pa.RecordBatch:
    """Build visits to the root page, using each search's k-th hit as its threshold once it has k hits."""
    sizes = searches["search"].field("size").to_numpy()
    lengths = hits.value_lengths().to_numpy()
    last_id, *_, score = (
        hits.flatten()
        .take(pa.array(lengths.cumsum() - 1, mask=lengths < sizes.clip(1)))
        .flatten()
    )
    columns = {
        "floor": score,
        "floor_id": last_id,
        "node": pa.nulls(len(hits)),
        "position": pa.nulls(len(hits)),
    }
    return pa.record_batch(
        {"row": searches["row"], "search": searches["search"], **columns}
    )


def _merge_hits(results: pa.RecordBatch, sizes: pa.Array) -> pa.ListArray:
    rows = results["row"].to_numpy()[list_parent_indices(results["hits"])]
    hits_by_row = results["hits"].flatten().take(rows.argsort(kind="stable"))
    return merge_top_hits(
        to_list_array(hits_by_row, np.bincount(rows, minlength=len(sizes))), sizes
    )
