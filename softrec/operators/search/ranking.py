"""Top-k ranking of hits, and the task-local representation of a batch of searches."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from softrec.functions.arrow import list_parent_indices, to_list_array, to_matrix

# Scores within this tolerance are tied, and the smaller id ranks first.
TIE_TOLERANCE = 1e-12


class Hits(NamedTuple):
    """The items found so far for a batch of searches, as parallel arrays of search row, score and id rank."""

    rows: np.ndarray
    scores: np.ndarray
    ranks: np.ndarray

    @classmethod
    def none(cls) -> Hits:
        """Return an empty set of hits."""
        return cls(np.empty(0, int), np.empty(0), np.empty(0, int))

    def take(self, indices: np.ndarray) -> Hits:
        """Select hits by index or boolean mask."""
        return Hits(*(column[indices] for column in self))

    def join(self, other: Hits) -> Hits:
        """Concatenate these hits with ``other``."""
        return Hits(*map(np.concatenate, zip(self, other, strict=True)))


class Searches(NamedTuple):
    """The fields of the ``search`` column, plus the score threshold ``floor``: the k-th best score once k hits exist.

    Within a task, ids are encoded as ranks among the node's ids, and keys as indices into the node's known keys.
    """

    terms: np.ndarray
    offset: np.ndarray
    gain: np.ndarray
    center: np.ndarray
    width: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    keys: np.ndarray
    hashes: np.ndarray
    on_match: np.ndarray
    on_miss: np.ndarray
    size: np.ndarray
    slack: np.ndarray
    floor: np.ndarray
    floor_rank: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, sorted_ids: pa.Array, known_keys: pa.Array
    ) -> Searches:
        """Read searches from a record batch, converting each field to a matrix with one row per search."""
        search = batch["search"]
        fields = {
            field.name: (
                to_matrix(values)
                if pa.types.is_list(field.type)
                else values.to_numpy(False)[:, None]
            )
            for field, values in zip(search.type, search.flatten(), strict=True)
            if field.name != "keys"
        }
        fields["keys"] = encode_keys(search.field("keys"), known_keys)
        fields["terms"] = flush_to_zero(fields["terms"])
        floor = np.full(len(batch), -np.inf)
        floor_rank = np.zeros(len(batch), int)
        if "floor" in batch.column_names and batch["floor"].null_count < len(batch):
            floor = batch["floor"].fill_null(-np.inf).to_numpy()
            floor_rank = sorted_ids.to_numpy(False).searchsorted(
                batch["floor_id"].fill_null("").to_numpy(False)
            )
        return cls(
            **fields,
            floor=np.where(fields["size"] > 0, floor[:, None], np.inf),
            floor_rank=floor_rank[:, None],
        )

    def take(self, rows: np.ndarray | slice) -> Searches:
        """Select searches by row."""
        return Searches(*(field[rows] for field in self))

    def opens(self, bounds: np.ndarray, first_ranks: np.ndarray | int) -> np.ndarray:
        """Return a mask of the groups that cannot be pruned, given their score bounds and smallest id ranks."""
        margin = np.maximum(
            TIE_TOLERANCE, self.slack * np.abs(np.nan_to_num(self.floor))
        )
        wins_ties = (first_ranks < self.floor_rank) & (self.slack == 0)
        return bounds > np.where(
            wins_ties, _tie_cutoffs(self.floor), self.floor + margin
        )

    def offer(
        self, hits: Hits, rows: np.ndarray, scores: np.ndarray, ranks: np.ndarray
    ) -> Hits:
        """Merge scored items into the top-k hits and raise the score thresholds in place.

        Row i of ``scores`` and ``ranks`` belongs to search ``rows[i]``.
        """
        sizes, floor = self.size[:, 0], self.floor[rows]
        kth_scores = np.take_along_axis(
            np.sort(scores), np.maximum(scores.shape[1] - self.size[rows], 0), 1
        )
        score_rows, slots = np.nonzero(
            (scores >= kth_scores - TIE_TOLERANCE) & (scores > _tie_cutoffs(floor))
        )
        new_hits = Hits(
            rows[score_rows], scores[score_rows, slots], ranks[score_rows, slots]
        )
        beats_floor = (new_hits.scores > floor[score_rows, 0] + TIE_TOLERANCE) | (
            new_hits.ranks < self.floor_rank[new_hits.rows, 0]
        )

        needs_rerank = np.isin(hits.rows, new_hits.rows[beats_floor], kind="table")
        candidates = hits.take(needs_rerank).join(new_hits.take(beats_floor))
        top_hits = candidates.take(top_k_indices(*candidates, sizes))
        kth_hits = top_hits.take(
            _positions_in_row(top_hits.rows) == sizes[top_hits.rows] - 1
        )
        self.floor[kth_hits.rows, 0], self.floor_rank[kth_hits.rows, 0] = (
            kth_hits.scores,
            kth_hits.ranks,
        )
        return hits.take(~needs_rerank).join(top_hits)


def encode_keys(keys: pa.ListArray, known_keys: pa.Array) -> np.ndarray:
    """Encode equal-length key lists as a matrix of indices into ``known_keys``, using -1 for unknown keys."""
    codes = pc.index_in(keys.flatten(), known_keys).fill_null(-1).to_numpy()
    return codes.reshape(len(keys), len(codes) // max(len(keys), 1))


def flush_to_zero(terms: np.ndarray) -> np.ndarray:
    """Replace near-zero terms with 0, since their products would be slow subnormal numbers."""
    return np.where(np.abs(terms) < 1e-100, 0.0, terms)


def top_k_indices(
    rows: np.ndarray, scores: np.ndarray, ranks: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return the indices of each row's top ``sizes[row]`` hits, ordered by row and then from best to worst."""
    by_score = np.lexsort((-scores, rows))
    rows, scores = rows[by_score], scores[by_score]
    tie_groups = np.cumsum(
        (np.diff(rows, prepend=-1) != 0)
        | (np.diff(scores, prepend=0.0) < -TIE_TOLERANCE)
    )
    order = by_score[np.argsort((tie_groups << 32) + ranks[by_score], kind="stable")]
    return order[_positions_in_row(rows) < sizes[rows]]


def merge_top_hits(hits: pa.ListArray, sizes: pa.Array) -> pa.ListArray:
    """Deduplicate, sort and truncate hit lists that were combined from several blocks."""
    rows = list_parent_indices(hits)
    flat_hits = hits.flatten()
    ranks = pc.rank(flat_hits.field(0), tiebreaker="dense").to_numpy().astype(int)
    _, distinct = np.unique((rows << 32) + ranks, return_index=True)
    scores = flat_hits.field("score").to_numpy()
    top_indices = distinct[
        top_k_indices(
            rows[distinct], scores[distinct], ranks[distinct], sizes.to_numpy()
        )
    ]
    return to_list_array(
        flat_hits.take(top_indices), np.bincount(rows[top_indices], minlength=len(hits))
    )


def _tie_cutoffs(scores: np.ndarray) -> np.ndarray:
    """Return the highest values too low to tie with ``scores``, even where the tolerance is lost to rounding."""
    return np.nextafter(scores - TIE_TOLERANCE, -np.inf)


def _positions_in_row(sorted_rows: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_rows)) - sorted_rows.searchsorted(sorted_rows)
