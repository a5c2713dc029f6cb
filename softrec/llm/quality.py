"""Text quality classifier: kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the normal equations have a fixed
size and each partition contributes one partial sum. Isotonic regression then maps ridge scores to the fraction of
positive labels. It is fitted on leave-one-out scores, so both steps can use all labelled rows without optimistic bias.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.arrow import from_matrix, to_matrix
from softrec.llm.arrays import chunked_arrow_udf
from softrec.llm.frames import deduplicate_by_id, select_doc_texts
from softrec.llm.text_statistics import STATISTICS, compute_text_statistics
from softrec.operators.joins import KeySet
from softrec.runtime import store

QUALITY_THRESHOLD = 0.7

# Lower bound on the scale of low-variance statistics, so that a single digit cannot make a text an outlier.
_MIN_SCALE = 0.1
_CALIBRATION_BINS = 1000
_ROWS_PER_MATMUL = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample features for a Gaussian kernel with one bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        return np.sqrt(2 / len(self.phases)) * np.cos(
            statistics @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression weights and the knots of the isotonic curve that maps ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the probability of high quality, based only on the full text. Null and blank texts score 0."""
        return chunked_arrow_udf(self._scores, "double")(text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        statistics = compute_text_statistics(texts)
        calibrated = np.interp(
            self.features(statistics) @ self.weights, self.knots, self.probabilities
        )
        return pa.array(
            np.where(statistics[:, STATISTICS.index("brevity")] < 1, calibrated, 0.0)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 512,
    reg_param: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``, using only their text.

    Null labels and labels for unknown documents are ignored, and multiple labels for a document are averaged.
    Documents with a null id are dropped and the rest are deduplicated by id. If no document is labelled, there are
    no negative examples and every text that contains words scores 1.
    """
    valid_labels = labels.filter(
        F.col("quality").isNotNull() & F.col("doc_id").isNotNull()
    )
    targets = valid_labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("target")
    )
    targets, labelled_ids = KeySet.store(targets, "doc_id")
    # If the labels are too large to broadcast, all texts are featurized first, which is cheaper than shuffling them.
    texts = labelled_ids.narrow(select_doc_texts(deduplicate_by_id(docs)), "doc_id")
    statistics_udf = chunked_arrow_udf(
        lambda texts: from_matrix(compute_text_statistics(texts)), "array<double>"
    )
    doc_statistics = texts.select("doc_id", statistics_udf("text").alias("statistics"))
    examples = store(doc_statistics.join(targets, "doc_id").drop("doc_id"))

    stddevs = examples.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    stddevs = np.array([max(stddev or 0, _MIN_SCALE) for stddev in stddevs])
    features = FourierFeatures.draw(
        stddevs * np.sqrt(len(STATISTICS)), n_features, seed
    )
    equations = _compute_normal_equations(examples, features)
    # Invert by eigendecomposition: OpenBLAS's threaded LU factorisation can hang in a process that has forked.
    inverse = np.linalg.pinv(
        equations[:, :-1] + reg_param * np.eye(n_features), hermitian=True
    )
    weights = inverse @ equations[:, -1]
    return QualityModel(
        features,
        weights,
        *fit_isotonic_curve(
            _bin_leave_one_out_scores(examples, features, weights, inverse)
        ),
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores at least ``threshold``, preserving all columns."""
    return docs.filter(model.score("text") >= threshold)


def fit_isotonic_curve(
    bins: list[tuple[int, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on (count, score sum, target sum) bins sorted by score. Return the pool means."""
    pools: list[np.ndarray] = []
    for pool in np.array(bins or [(1, 0, 1)], float):
        while pools and pools[-1][2] / pools[-1][0] >= pool[2] / pool[0]:
            pool = pool + pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.transpose(pools)
    return score_sums / counts, target_sums / counts


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_MATMUL):
            chunk = batch.slice(start, _ROWS_PER_MATMUL)
            yield features(to_matrix(chunk["statistics"])), chunk["target"].to_numpy()


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Compute ``[Z'Z | Z'y]``. Per-partition partial sums are reduced by equation on the executors."""
    n_features = len(features.phases)
    schema = "equation long, terms array<double>"

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = (
            z.T @ np.column_stack([z, y])
            for z, y in _featurize_batches(batches, features)
        )
        terms = sum(products, np.zeros((n_features, n_features + 1)))
        yield pa.record_batch(
            {"equation": np.arange(n_features), "terms": from_matrix(terms)}
        )

    def sum_by_equation(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((n_features, n_features + 1))
        for batch in filter(len, batches):
            np.add.at(total, batch["equation"].to_numpy(), to_matrix(batch["terms"]))
        return total

    def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum_by_equation(batches)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch(
            {"equation": nonzero_rows, "terms": from_matrix(total[nonzero_rows])}
        )

    merged = (
        examples.mapInArrow(compute_partial_sum, schema)
        .repartition("equation")
        .mapInArrow(merge_sums, schema)
    )
    return sum_by_equation(merged.toArrow().to_batches())


def _bin_leave_one_out_scores(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[int, float, float]]:
    """Return a histogram of leave-one-out scores as (count, score sum, target sum) bins sorted by score."""

    def leave_one_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for z, y in _featurize_batches(batches, features):
            leverage = np.einsum("ij,ij->i", z @ inverse, z)
            yield pa.record_batch(
                {
                    "score": np.clip(
                        (z @ weights - leverage * y) / (1 - leverage), 0, 1
                    ),
                    "target": y,
                }
            )

    scored = examples.mapInArrow(leave_one_out, "score double, target double")
    bins = scored.groupBy(F.floor(F.col("score") * _CALIBRATION_BINS))
    return [
        row[1:]
        for row in sorted(
            bins.agg(F.count("*"), F.sum("score"), F.sum("target")).collect()
        )
    ]
