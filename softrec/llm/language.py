"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a suffix automaton built from labelled reference text. A document is greedily parsed into the longest
phrases found in that reference. The phrase count times the log of the reference length estimates the document's code
length under that language, and the language with the shortest code length is predicted. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from softrec.llm.arrays import find_equal_runs, chunked_arrow_udf, concat_ranges
from softrec.llm.suffix_automaton import count_phrases, build_phrase_table
from softrec.operators.sampling import uniform_draw
from softrec.runtime import collect_bounded, store

UNDETERMINED = "und"

# Non-letter ASCII characters carry no language signal, so they are treated as word separators.
_NON_LETTER_BYTES = bytes(value for value in range(128) if not chr(value).isalpha())
_NON_LETTERS_TO_SPACES = bytes.maketrans(
    _NON_LETTER_BYTES, b" " * len(_NON_LETTER_BYTES)
)
_MAX_LANGUAGES = 1000
_SAMPLE_CHARACTERS = 256
# Segment size in bytes for vectorized parsing. Each segment starts a new phrase in every language.
_STRETCH = 256
_MAX_TABLE_SIZE = 2**31
_PREDICTION_SCHEMA = "lang string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """An automaton and phrase cost per language, most frequent first. ``alphabet`` maps bytes to symbols."""

    languages: list[str]
    tables: list[np.ndarray]
    phrase_costs: np.ndarray
    alphabet: bytes

    def predict(self, text: Column | str) -> Column:
        """Return a struct with the predicted ``lang`` of the full text and its posterior probability as ``score``.

        Ties are broken by most labelled rows, then by language name. Returns ``und`` with score 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        broadcast_tables = SparkSession.active().sparkContext.broadcast(self.tables)
        base_model = replace(self, tables=[])
        classify_udf = chunked_arrow_udf(
            lambda texts: replace(base_model, tables=broadcast_tables.value).classify(
                texts
            ),
            _PREDICTION_SCHEMA,
        )
        return classify_udf(F.make_valid_utf8(text))

    def classify(self, texts: pa.Array) -> pa.StructArray:
        """Classify an in-memory Arrow array of texts, with the same semantics as ``predict``."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_rows = np.flatnonzero(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if self.languages and len(valid_rows):
            costs = self._phrase_counts(texts.take(valid_rows)) * self.phrase_costs
            lang_indices[valid_rows] = costs.argmin(axis=1)
            scores[valid_rows] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(lang_indices), scores], ["lang", "score"]
        )

    def _phrase_counts(self, texts: pa.Array) -> np.ndarray:
        data, sizes = _normalize_texts(texts)
        symbols = np.frombuffer(
            data.translate(self.alphabet) + bytes(_STRETCH), np.uint8
        )
        n_segments = -(-sizes // _STRETCH)
        rows = np.repeat(np.arange(len(texts)), n_segments)
        offsets = concat_ranges(0, n_segments) * _STRETCH
        starts = (np.cumsum(sizes) - sizes)[rows] + offsets
        lengths = np.minimum(sizes[rows] - offsets, _STRETCH)
        order = np.argsort(-lengths)
        symbols_by_step = np.lib.stride_tricks.sliding_window_view(symbols, _STRETCH)[
            starts[order]
        ].T.copy()
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        steps = [
            step_symbols[:n_active]
            for step_symbols, n_active in zip(symbols_by_step, active_counts)
        ]
        return np.column_stack(
            [
                np.bincount(rows[order], count_phrases(table, steps))
                for table in self.tables
            ]
        )


def fit_language_model(
    labelled: DataFrame,
    reference_bytes: int = 2**15,
    model_bytes: int = 2**27,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns. Rows with a null in either, or no letters, are not sampled.

    Each language's reference text is a seeded sample of short passages from many documents, capped at
    ``reference_bytes``. With many languages, references are truncated further to keep the combined size of the
    automata within ``model_bytes``. Duplicate rows contribute a single passage.
    """
    training_rows = labelled.select(
        F.col("lang").cast("string"), F.col("text").cast("string")
    )
    row_counts = dict(
        collect_bounded(
            training_rows.groupBy("lang").count().dropna(), _MAX_LANGUAGES, "languages"
        )
    )
    samples = _sample_references(training_rows.dropna(), reference_bytes, seed)
    references = {
        lang: samples[lang]
        for lang in sorted(samples, key=lambda lang: (-row_counts[lang], lang))
    }
    # An automaton has at most two states per reference byte and uses four bytes per (state, symbol) pair.
    entries_per_language = (
        min(model_bytes // max(len(references), 1), _MAX_TABLE_SIZE) // 8
    )
    bytes_by_frequency = [
        value for value, _ in Counter(b"".join(references.values())).most_common()
    ]
    n_symbols = len(bytes_by_frequency) + 1
    byte_to_symbol = {value: symbol for symbol, value in enumerate(bytes_by_frequency)}
    alphabet = bytes(byte_to_symbol.get(value, n_symbols - 1) for value in range(256))
    max_length = max(min(reference_bytes, entries_per_language // n_symbols), 1)
    encoded = [
        reference[:max_length].translate(alphabet) for reference in references.values()
    ]
    costs = np.log([len(reference) + 256 for reference in encoded])
    return LanguageModel(
        list(references),
        [build_phrase_table(reference, n_symbols) for reference in encoded],
        costs,
        alphabet,
    )


def _sample_references(
    labelled: DataFrame, reference_bytes: int, seed: int
) -> dict[str, bytes]:
    """Sample one passage at a random offset from each of a bounded number of documents per language.

    Uses bottom-k sampling over the hashes of distinct passages. Each task emits only its local bottom-k, and a
    log-scale histogram of those hashes then determines the global cutoff.
    """
    n_passages = 2 * reference_bytes // _SAMPLE_CHARACTERS + 1

    def select_bottom_k(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reservoir: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            deduped = (
                pa.Table.from_batches([*reservoir, batch])
                .group_by(batch.column_names)
                .aggregate([])
                .cast(batch.schema)
            )
            deduped = deduped.sort_by(
                [(name, "ascending") for name in batch.column_names]
            )
            _, language_counts = find_equal_runs(deduped["lang"].to_numpy())
            reservoir = deduped.filter(
                concat_ranges(0, language_counts) < n_passages
            ).to_batches()
        yield from reservoir

    start = F.pmod(
        F.xxhash64("text", F.lit(seed)),
        F.greatest(F.length("text") - _SAMPLE_CHARACTERS + 1, F.lit(1)),
    )
    passage = F.make_valid_utf8(
        F.substring("text", start.cast("int") + 1, F.lit(_SAMPLE_CHARACTERS))
    )
    sample_key = F.when(F.col("passage").rlike(r"\p{L}"), uniform_draw("passage", seed))
    passages = labelled.withColumn("passage", passage).select(
        "lang", sample_key.alias("luck"), "passage"
    )
    candidates = (
        passages.mapInArrow(select_bottom_k, passages.schema).dropna().distinct()
    )
    candidates = store(candidates.withColumn("magnitude", F.floor(F.log2("luck"))))
    n_smaller = F.sum("count").over(
        Window.partitionBy("lang").orderBy("magnitude")
    ) - F.col("count")
    histogram = (
        candidates.groupBy("lang", "magnitude")
        .count()
        .withColumn("needed", n_smaller < n_passages)
    )
    sample = candidates.join(
        F.broadcast(histogram.filter("needed")), ["lang", "magnitude"], "left_semi"
    )
    passages_by_language = defaultdict(list)
    for lang, _, text in sorted(sample.drop("magnitude").collect()):
        passages_by_language[lang].append(text)
    return {
        lang: _normalize_texts(pa.array(texts))[0]
        for lang, texts in passages_by_language.items()
    }


def _normalize_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated texts, lowercased with one space after each word, and their lengths in bytes."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary())
    data = np.frombuffer(
        b" ".join([*lowercased.to_pylist(), b""]).translate(_NON_LETTERS_TO_SPACES),
        np.uint8,
    )
    keep_mask = data != ord(" ")
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    sizes = pc.binary_length(lowercased).to_numpy() + 1
    return data[keep_mask].tobytes(), np.add.reduceat(
        keep_mask, np.cumsum(sizes) - sizes, dtype=np.int64
    )
