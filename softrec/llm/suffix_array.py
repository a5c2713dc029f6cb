"""A suffix array over word codes, with vectorized search."""

from __future__ import annotations

import numpy as np

from softrec.llm.arrays import find_equal_runs

# Marks the end of a text or a word that appears in no pattern. Matches never cross a sentinel.
SENTINEL = -1


class SuffixArray:
    """Sorted suffixes of a code sequence, each compared up to its next sentinel. The last code must be ``SENTINEL``."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        self.suffixes = _sort_suffixes(codes)

    def narrow(
        self, low: np.ndarray, high: np.ndarray, depth: int, target_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow intervals of suffixes sharing a prefix of ``depth`` codes to those whose next code is the target."""
        low = self._bisect(low, high, depth, target_codes)
        return low, self._bisect(low, high, depth, target_codes + 1)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, target_codes: np.ndarray
    ) -> np.ndarray:
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            mid = (low + high) >> 1
            mid_codes = self._codes.take(
                self.suffixes.take(mid, mode="clip") + depth, mode="clip"
            )
            below_target = (mid_codes < target_codes) & (low < high)
            low = np.where(below_target, mid + 1, low)
            high = np.where(below_target, high, mid)
        return low


def _sort_suffixes(codes: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling (Larsson and Sadakane, 2007). Each pass sorts only those still tied."""
    sentinels = np.flatnonzero(codes == SENTINEL)
    suffixes = np.flatnonzero(codes != SENTINEL)
    # Give each sentinel a unique rank below all words, so that a sentinel always breaks a tie.
    ranks = codes.astype(np.int64) + len(sentinels)
    ranks[sentinels] = np.arange(len(sentinels))
    tied_indices, depth = np.arange(len(suffixes)), 1
    while len(tied_indices):
        tied_suffixes = suffixes[tied_indices]
        keys = ranks[tied_suffixes] << 32 | ranks[tied_suffixes + depth]
        order = np.argsort(keys)
        suffixes[tied_indices] = tied_suffixes = tied_suffixes[order]
        run_starts, run_lengths = find_equal_runs(keys[order])
        ranks[tied_suffixes] = np.repeat(tied_indices[run_starts], run_lengths) + len(
            sentinels
        )
        tied_indices = tied_indices[np.repeat(run_lengths > 1, run_lengths)]
        depth = 2 * depth
    return suffixes
