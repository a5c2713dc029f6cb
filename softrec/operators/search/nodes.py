"""Task-level operations on one index node: scoring the items of a block, or routing to the children of a page."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from softrec.functions.arrow import list_parent_indices, to_list_array, to_matrix
from softrec.operators.search.layout import spatial_order
from softrec.operators.search.ranking import (
    TIE_TOLERANCE,
    Hits,
    Searches,
    flush_to_zero,
    encode_keys,
)

# Each leaf maps to one 64-bit word of an exclusion bitmap, with one bit per item.
LEAF_SIZE = 64
_BITMAP_WORD_DTYPE = np.dtype([("leaf", "<i4"), ("bits", "<i8")])

NODE_SCHEMA = (
    "first_id string, low array<double>, high array<double>, signatures array<bigint>, slots array<string>, "
    "payload binary, details binary"
)

_SEARCH_BATCH_SIZE = 256
_LEAF_BATCH_SIZE = 2048
_CACHE_BLOCK_LEAVES = 48
_NO_KEYS = pa.array([], pa.string())


@dataclass
class Node:
    """Groups of items, each summarized by a bounding box that gives an upper bound on its items' scores.

    The rows of ``low`` and ``high`` are gain, center, width and then the terms. Each row of ``signatures`` holds the
    64-bit Bloom filters for one key. Columns are groups.
    """

    sorted_ids: pa.Array
    first_ranks: np.ndarray
    low: np.ndarray
    high: np.ndarray
    signatures: np.ndarray

    @classmethod
    def load(cls, payload: bytes) -> Node:
        """Deserialize a node from a row's payload."""
        return cls(**pickle.loads(payload))

    def dump(self) -> bytes:
        """Serialize the node to a payload."""
        return pickle.dumps(vars(self))

    def to_row(
        self, slots: pa.Array, details: pa.RecordBatch | None = None
    ) -> pa.RecordBatch:
        """Return a ``NODE_SCHEMA`` row with the bounding box of all groups and the serialized node."""
        return pa.record_batch(
            {
                "first_id": self.sorted_ids[:1],
                "low": [self.low.min(axis=1)],
                "high": [self.high.max(axis=1)],
                "signatures": pa.array(
                    [np.bitwise_or.reduce(self.signatures, axis=1)],
                    pa.list_(pa.int64()),
                ),
                "slots": to_list_array(slots, np.array([len(slots)])),
                "payload": [self.dump()],
                "details": [pickle.dumps(details)],
            }
        )

    def bounds(self, searches: Searches) -> np.ndarray:
        """Return an upper bound on the item scores for each search and group."""
        min_center, max_center = self.low[1], self.high[1]
        distance = np.minimum(np.maximum(searches.center, min_center), max_center)
        distance -= searches.center
        bounds = _gaussian_kernel(
            distance, searches.width + _collapse_constant_row(self.high[2])
        )
        bounds *= np.maximum(searches.gain + _collapse_constant_row(self.high[0]), 0)
        coefficients = np.hstack(
            [
                np.maximum(searches.terms, 0),
                np.minimum(searches.terms, 0),
                searches.offset,
            ]
        )
        bounds += coefficients @ np.vstack(
            [self.high[3:], self.low[3:], np.ones_like(min_center)]
        )

        for key_idx, signatures in enumerate(self.signatures):
            on_miss = searches.on_miss[:, [key_idx]]
            on_match = np.maximum(searches.on_match[:, [key_idx]], on_miss)
            rule_rows = np.flatnonzero((on_match != 0) | (on_miss != 0))
            key_bits = _bloom_signature(searches.hashes[rule_rows, key_idx, None])
            bounds[rule_rows] += np.where(
                signatures & key_bits == key_bits,
                on_match[rule_rows],
                on_miss[rule_rows],
            )
        lowest = searches.lowest
        highest = searches.highest
        np.putmask(
            bounds,
            (max_center < lowest) | (min_center > highest) | (lowest > highest),
            -np.inf,
        )
        return bounds

    def could_improve(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return, for each search, whether any group could contain an item that beats its score threshold."""
        masks = (
            searches.opens(self.bounds(searches), self.first_ranks)
            for _, searches in self.chunks(batch)
        )
        return np.concatenate([mask.any(axis=1) for mask in masks])

    def outline(self, groups: np.ndarray, groups_per_box: int) -> Node:
        """Return a node with only the bounding boxes of ``groups``, merged ``groups_per_box`` at a time."""
        starts = np.arange(0, len(groups), groups_per_box)
        id_indices, first_ranks = np.unique(
            np.minimum.reduceat(self.first_ranks[groups], starts), return_inverse=True
        )
        reductions = (
            (np.minimum, self.low),
            (np.maximum, self.high),
            (np.bitwise_or, self.signatures),
        )
        boxes = (
            ufunc.reduceat(stats[:, groups], starts, axis=1)
            for ufunc, stats in reductions
        )
        return Node(self.sorted_ids.take(id_indices), first_ranks, *boxes)

    def chunks(
        self, batch: pa.RecordBatch, known_keys: pa.Array = _NO_KEYS
    ) -> Iterator[tuple[pa.RecordBatch, Searches]]:
        """Split a batch into chunks small enough for a searches-by-groups matrix to fit in memory."""
        searches = Searches.of(batch, self.sorted_ids, known_keys)
        for start in range(0, len(batch), _SEARCH_BATCH_SIZE):
            rows = slice(start, start + _SEARCH_BATCH_SIZE)
            yield batch[rows], searches.take(rows)


@dataclass
class Page(Node):
    """An internal node whose groups are its child nodes."""

    children: np.ndarray

    @classmethod
    def build(cls, nodes: pa.Table) -> pa.RecordBatch:
        """Build a page row from the rows of its child nodes."""
        nodes = nodes.sort_by("first_id")
        ids = nodes["first_id"].combine_chunks()
        boxes = (
            to_matrix(nodes[name]).T.copy() for name in ("low", "high", "signatures")
        )
        return cls(ids, np.arange(len(ids)), *boxes, nodes["node"].to_numpy()).to_row(
            ids[:0]
        )

    def route(self, batch: pa.RecordBatch, beam: int) -> Iterator[pa.RecordBatch]:
        """Route each search to its top ``beam`` children by score bound, pruning any that cannot improve its results.

        One extra visit is emitted for the first candidate child outside the beam. Its ``position`` in the bound
        order signals that the search is not finished.
        """
        for visits, searches in self.chunks(batch):
            bounds = self.bounds(searches)
            order = _argsort_by_bound(bounds)
            is_candidate = np.take_along_axis(
                searches.opens(bounds, self.first_ranks), order, 1
            )
            is_candidate[:, beam:] &= is_candidate[:, beam:].cumsum(axis=1) == 1
            rows, positions = np.nonzero(is_candidate)
            routed = visits.drop_columns(["node", "position"]).take(rows)
            routed = routed.append_column(
                "node", pa.array(self.children[order[rows, positions]])
            )
            yield routed.append_column("position", pa.array(positions))

    def plan(self, batch: pa.RecordBatch, beam: int) -> Iterator[pa.RecordBatch]:
        """Aggregate ``route`` to one row per search: the ``blocks`` in the beam and any ``position`` outside it."""
        route_input = batch.select(["search", "floor", "floor_id", "node", "position"])
        routed = self.route(
            route_input.append_column("row", pa.array(np.arange(len(batch)))), beam
        )
        visits = pa.concat_batches(
            [chunk.select(["row", "node", "position"]) for chunk in routed]
        )
        rows, nodes, positions = (column.to_numpy() for column in visits.columns)
        in_beam = positions < beam
        next_pos = np.zeros(len(batch), int)
        next_pos[rows[~in_beam]] = positions[~in_beam]
        blocks = to_list_array(
            pa.array(nodes[in_beam]), np.bincount(rows[in_beam], minlength=len(batch))
        )
        planned = batch.drop_columns("position").append_column(
            "position", pa.array(next_pos, mask=next_pos < beam)
        )
        yield planned.append_column("blocks", blocks)


@dataclass
class Block(Node):
    """A node whose groups are leaves of items. Item arrays are indexed by leaf first and by slot last.

    ``keys`` are indices into ``known_keys``. ``details`` has the columns returned with each hit. The payload includes
    only the id column; the others are stored separately. ``leaf_numbers`` are the ascending leaf ids used by bitmaps.
    """

    values: np.ndarray
    keys: np.ndarray
    known_keys: pa.Array
    ranks: np.ndarray
    leaf_numbers: np.ndarray
    details: pa.RecordBatch

    @classmethod
    def build(cls, items: pa.Table) -> pa.RecordBatch:
        """Build a block row from items, padding the last leaf with copies of its last item."""
        (details,) = items.sort_by(items.column_names[0]).combine_chunks().to_batches()
        item = details["item"]
        order = spatial_order(to_matrix(item.field("layout")), LEAF_SIZE)
        ranks = np.pad(order, (0, -len(order) % LEAF_SIZE), mode="edge").reshape(
            -1, LEAF_SIZE
        )
        gaussian = [
            item.field(name).to_numpy(False) for name in ("gain", "center", "width")
        ]
        values = (
            np.column_stack([*gaussian, flush_to_zero(to_matrix(item.field("terms")))])[
                ranks
            ]
            .swapaxes(1, 2)
            .copy()
        )
        known_keys = item.field("keys").flatten().unique()
        keys = encode_keys(item.field("keys"), known_keys)[ranks].swapaxes(1, 2).copy()
        signatures = np.bitwise_or.reduce(
            _bloom_signature(to_matrix(item.field("hashes")))[ranks], axis=1
        )
        boxes = values.min(axis=2).T.copy(), values.max(axis=2).T.copy(), signatures.T
        contents = (
            values,
            keys,
            known_keys,
            ranks,
            np.arange(len(ranks)),
            details.select([0]),
        )
        block = cls(details[0], ranks.min(axis=1), *boxes, *contents)
        return block.to_row(details[0].take(order), details.drop_columns("item"))

    def with_details(self, details: bytes | None) -> Block:
        """Return the block with all item columns loaded from its row's serialized ``details``, if provided."""
        return replace(self, details=pickle.loads(details)) if details else self

    def without_details(self) -> Block:
        """Return a copy of the block with only the id column in ``details``."""
        return replace(self, details=self.details.select([0]))

    def only(self, leaves: np.ndarray) -> Block:
        """Return a block restricted to ``leaves``, which must be ascending. The full block's bitmaps remain valid."""
        item_indices, ranks = _factorize(self.ranks[leaves])
        used_keys, keys = _factorize(self.keys[leaves])
        boxes = (
            stats[:, leaves].copy() for stats in (self.low, self.high, self.signatures)
        )
        contents = (
            self.values[leaves],
            keys,
            self.known_keys.take(used_keys),
            ranks,
            self.leaf_numbers[leaves],
        )
        return Block(
            self.sorted_ids.take(item_indices),
            ranks.min(axis=1),
            *boxes,
            *contents,
            self.details.take(item_indices),
        )

    def leaf_bytes(self) -> np.ndarray:
        """Estimate the bytes that each leaf adds to the payload and details."""
        array_bytes = sum(
            field.nbytes
            for field in vars(self).values()
            if isinstance(field, np.ndarray)
        ) // len(self.ranks)
        item_bytes = [
            rows.nbytes + 2 * rows[0].nbytes
            for rows in map(self.details.take, self.ranks)
        ]
        return array_bytes + np.add(
            item_bytes,
            [self.known_keys.take(np.unique(keys)).nbytes for keys in self.keys],
        )

    def scan(self, batch: pa.RecordBatch, keep: list[str]) -> Iterator[pa.RecordBatch]:
        """Yield each search's ``keep`` columns and ``hits``: the block's top items that beat its score threshold."""
        for visits, searches in self.chunks(batch, self.known_keys):
            rows, scores, ranks = self._best(
                searches, self._excluded(visits["excluded"])
            )
            hits = (
                self.details.take(ranks)
                .append_column("score", pa.array(scores))
                .to_struct_array()
            )
            yield visits.select(keep).append_column(
                "hits", to_list_array(hits, np.bincount(rows, minlength=len(visits)))
            )

    def _excluded(self, bitmaps: pa.BinaryArray) -> np.ndarray:
        """Decode bitmaps into one word per search and leaf, with bits set for excluded items and padding slots."""
        packed = bitmaps.fill_null(b"").to_pylist()
        words = np.frombuffer(b"".join(packed), _BITMAP_WORD_DTYPE)
        rows = np.repeat(
            np.arange(len(packed)),
            [len(bitmap) // _BITMAP_WORD_DTYPE.itemsize for bitmap in packed],
        )
        excluded = np.zeros((len(packed), len(self.ranks)), _BITMAP_WORD_DTYPE["bits"])
        in_block = np.isin(words["leaf"], self.leaf_numbers)
        excluded[
            rows[in_block], self.leaf_numbers.searchsorted(words["leaf"][in_block])
        ] = words["bits"][in_block]
        if last_leaf_size := len(self.sorted_ids) % LEAF_SIZE:
            excluded[:, -1] |= -1 << last_leaf_size
        return excluded

    def _best(self, searches: Searches, excluded: np.ndarray) -> Hits:
        """Score leaves by descending bound, in growing batches, until none can beat the score threshold."""
        bounds = self.bounds(searches)
        order = _argsort_by_bound(bounds)
        hits, start, stride = Hits.none(), 0, 1
        while start < order.shape[1]:
            leaves = order[:, start : start + stride]
            leaf_bounds = np.take_along_axis(bounds, leaves, 1)
            if not searches.opens(leaf_bounds + TIE_TOLERANCE, -1).any():
                break
            rows, cols = np.nonzero(
                searches.opens(leaf_bounds, self.first_ranks[leaves])
            )
            leaves = leaves[rows, cols]
            scores = self._scores(searches.take(rows), leaves, excluded[rows, leaves])
            hits = searches.offer(hits, rows, scores, self.ranks[leaves])
            # Approximate results depend on the stride, so it must not depend on the other searches in the batch.
            n_active = (
                _SEARCH_BATCH_SIZE
                if (searches.slack > TIE_TOLERANCE).any()
                else max(len(set(rows)), 16)
            )
            start = start + stride
            stride = min(2 * stride, _LEAF_BATCH_SIZE // n_active)
        return hits.take(hits.rows.argsort(kind="stable"))

    def _scores(
        self, searches: Searches, leaves: np.ndarray, excluded: np.ndarray
    ) -> np.ndarray:
        """Score one leaf per search. Excluded and filtered-out items score negative infinity."""
        gain, center, width = (self.values[leaves, row] for row in range(3))
        scores = _gaussian_kernel(center - searches.center, searches.width + width)
        scores *= searches.gain + gain
        scores += searches.offset
        for start in range(0, len(leaves), _CACHE_BLOCK_LEAVES):
            rows = slice(start, start + _CACHE_BLOCK_LEAVES)
            scores[rows] += (
                searches.terms[rows, None] @ self.values[leaves[rows], 3:]
            )[:, 0]
        for key_idx in np.flatnonzero(
            searches.on_match.any(axis=0) | searches.on_miss.any(axis=0)
        ):
            matches = self.keys[leaves, key_idx] == searches.keys[:, [key_idx]]
            scores += np.where(
                matches, searches.on_match[:, [key_idx]], searches.on_miss[:, [key_idx]]
            )
        is_excluded = (
            np.unpackbits(excluded.view(np.uint8), bitorder="little")
            .view(bool)
            .reshape(scores.shape)
        )
        np.putmask(
            scores,
            is_excluded | (center < searches.lowest) | (center > searches.highest),
            -np.inf,
        )
        return scores


def to_bitmaps(locations: pa.ListArray) -> pa.ListArray:
    """Convert (``node``, ``slot``) lists to (``node``, ``excluded``) lists, with one bitmap word per affected leaf."""
    columns = list_parent_indices(locations), *(
        field.to_numpy().astype(int) for field in locations.flatten().flatten()
    )
    order = np.lexsort(columns[::-1])
    rows, nodes, slots = (column[order] for column in columns)
    starts = _run_start_indices(rows, nodes, slots // LEAF_SIZE)
    words = np.empty(len(starts), _BITMAP_WORD_DTYPE)
    words["leaf"] = slots[starts] // LEAF_SIZE
    words["bits"] = np.bitwise_or.reduceat(1 << slots % LEAF_SIZE, starts)
    return _pack_bitmaps(words, rows[starts], nodes[starts], len(locations))


def filter_bitmaps(bitmaps: pa.ListArray, leaves: pa.Table) -> pa.ListArray:
    """Filter the output of ``to_bitmaps`` to the words for the given (``node``, ``leaf``) pairs."""
    nodes, packed = bitmaps.flatten().flatten()
    words = np.frombuffer(b"".join(packed.to_numpy(False)), _BITMAP_WORD_DTYPE)
    entries = np.repeat(
        np.arange(len(packed)),
        pc.binary_length(packed).to_numpy() // _BITMAP_WORD_DTYPE.itemsize,
    )
    node_ids = leaves["node"].unique()
    entry_codes, leaf_codes = (
        pc.index_in(ids, node_ids).fill_null(len(node_ids)).to_numpy()
        for ids in (nodes, leaves["node"])
    )
    n_codes = np.int64(len(node_ids) + 1)
    is_match = np.isin(
        words["leaf"] * n_codes + entry_codes[entries],
        leaves["leaf"].to_numpy() * n_codes + leaf_codes,
    )
    matched = entries[is_match]
    return _pack_bitmaps(
        words[is_match],
        list_parent_indices(bitmaps)[matched],
        nodes.to_numpy()[matched],
        len(bitmaps),
    )


def _pack_bitmaps(
    words: np.ndarray, rows: np.ndarray, nodes: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Pack words into one list of bitmaps per row. The words must be sorted by row and node."""
    starts = _run_start_indices(rows, nodes)
    offsets = (np.append(starts, len(words)) * _BITMAP_WORD_DTYPE.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(words.tobytes())]
    bitmaps = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    entries = pa.record_batch(
        {"node": nodes[starts], "excluded": bitmaps}
    ).to_struct_array()
    return to_list_array(entries, np.bincount(rows[starts], minlength=n_rows))


def _run_start_indices(*columns: np.ndarray) -> np.ndarray:
    return np.flatnonzero(
        np.any([np.diff(column, prepend=-1) != 0 for column in columns], axis=0)
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of an array, and the array encoded as indices into them."""
    distinct = np.unique(values)
    return distinct, distinct.searchsorted(values).astype(values.dtype)


def _argsort_by_bound(bounds: np.ndarray) -> np.ndarray:
    """Return each row's column indices by descending bound, breaking ties by lowest index.

    The column index replaces the low bits of the gap to the best bound, because sort is much faster than argsort.
    """
    index_mask = (1 << bounds.shape[1].bit_length()) - 1
    sort_keys = (np.nan_to_num(bounds.max(axis=1, keepdims=True)) - bounds).view(
        np.int64
    )
    sort_keys &= ~index_mask
    sort_keys |= np.arange(bounds.shape[1])
    sort_keys.sort(axis=1)
    sort_keys &= index_mask
    return sort_keys


def _gaussian_kernel(distance: np.ndarray, width: np.ndarray) -> np.ndarray:
    """Apply a Gaussian with peak 1 to distances in place, clamping the tail at about 1e-87 to avoid subnormals."""
    distance *= distance
    distance *= -0.5 / (width * width)
    return np.exp(np.maximum(distance, -200, out=distance), out=distance)


def _collapse_constant_row(row: np.ndarray) -> np.ndarray:
    """Collapse a constant row to a single value, so that NumPy broadcasting saves a pass over a matrix."""
    return row[:1] if (row == row[0]).all() else row


def _bloom_signature(hashes: np.ndarray) -> np.ndarray:
    return (1 << (hashes & 63)) | (1 << (hashes >> 6 & 63))
