"""Language-agnostic surface statistics that distinguish prose from menus, all-caps text, symbol noise and repetition."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from softrec.llm.arrays import find_equal_runs
from softrec.llm.tokens import NON_BREAK, NON_SPACE, Tokens, byte_class, hash_ngrams

STATISTICS = (
    "brevity",
    "log_word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "symbol_share",
    "exclamation_share",
    "letterless_word_share",
    "short_word_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_line_share",
    "unfinished_line_share",
)

_LETTER = byte_class(rb"[A-Za-z\x80-\xFF]")
_CAPITAL = byte_class(rb"[A-Z]")
_DIGIT = byte_class(rb"[0-9]")
_SYMBOL = byte_class(rb"[^A-Za-z0-9\x80-\xFF\s.,;:!?'\"()-]")
_EXCLAMATION = byte_class(rb"[!?]")
_SENTENCE_END = byte_class(rb"[.!?\"]")


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` over each full text. A text without words has brevity 1 and zeros elsewhere."""
    words = Tokens(texts, NON_SPACE)
    lines = Tokens(texts, NON_BREAK)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    line_lengths = lines.ends - lines.starts

    def sum_by_text(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values, len(texts))

    def byte_share(char_class: bytes) -> np.ndarray:
        return (
            np.add.reduceat(
                words.marked(char_class), words.text_bounds[:-1], dtype=np.int32
            )
            / n_bytes
        )

    n_words = np.maximum(words.counts, 1)
    n_bytes = np.maximum(sum_by_text(words.rows, word_lengths), 1)
    line_bytes = np.maximum(sum_by_text(lines.rows, line_lengths), 1)
    has_letter = np.logical_or.reduceat(words.marked(_LETTER), words.starts)
    bigram_starts = words.window_starts(2)
    word_rows, word_repeats = _count_repeats(words.rows, hashes)
    bigram_rows, bigram_repeats = _count_repeats(
        words.rows[bigram_starts], hash_ngrams(hashes, 2)[bigram_starts]
    )
    line_rows, line_repeats = _count_repeats(lines.rows, lines.hashes())
    top_word_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_repeats, word_rows, word_repeats)
    statistics = {
        "brevity": 1 / np.sqrt(1 + words.counts),
        "log_word_length": np.log(n_bytes / n_words),
        "letter_share": byte_share(_LETTER),
        "capital_share": byte_share(_CAPITAL),
        "digit_share": byte_share(_DIGIT),
        "symbol_share": byte_share(_SYMBOL),
        "exclamation_share": byte_share(_EXCLAMATION),
        "letterless_word_share": sum_by_text(words.rows, ~has_letter) / n_words,
        "short_word_share": sum_by_text(words.rows, has_letter & (word_lengths <= 3))
        / n_words,
        "top_word_share": top_word_repeats / n_words,
        "repeated_pair_share": sum_by_text(bigram_rows, bigram_repeats) / n_words,
        "repeated_line_share": sum_by_text(line_rows, line_repeats)
        / np.maximum(lines.counts, 1),
        "unfinished_line_share": sum_by_text(
            lines.rows, line_lengths * ~lines.marked(_SENTENCE_END)[lines.ends - 1]
        )
        / line_bytes,
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _count_repeats(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each distinct value in each text, return the text's row index and the occurrence count minus one."""
    keys = np.sort(rows << 40 | (hashes >> 24).view(np.int64))
    run_starts, counts = find_equal_runs(keys)
    return keys[run_starts] >> 40, counts - 1
