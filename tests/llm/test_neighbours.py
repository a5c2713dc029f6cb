"""Test projection-based approximate nearest neighbour search against brute force."""

from collections import defaultdict
from math import inf, nan

import numpy as np
import pytest

from softrec.llm.neighbours import chi_square_quantile, find_nearest_neighbours
from softrec.runtime import local_table
from tests.llm import brute_force


def create_embeddings_df(spark, vectors):
    rows = [
        {"vec_id": vec_id, "embedding": vector, "cell": 0, "score": 0}
        for vec_id, vector in vectors
    ]
    return local_table(
        spark, rows, "vec_id long, embedding array<float>, cell int, score int"
    )


def search(spark, vectors, **options):
    embeddings_df = create_embeddings_df(spark, vectors)
    hits_by_query = defaultdict(list)
    for row in sorted(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 10 = 0"), **options
        ).collect()
    ):
        hits_by_query[row.query_id].append((row.vec_id, row.score))
        assert row.rank == len(hits_by_query[row.query_id])
    return hits_by_query


@pytest.fixture(scope="module")
def vectors():
    """Generate Gaussian clusters in which a third of all points are duplicates of one vector."""
    rng = np.random.default_rng(0)
    points = 3 * rng.standard_normal((12, 24))[
        rng.integers(12, size=1500)
    ] + rng.standard_normal((1500, 24))
    points[::3] = points[0]
    return dict(enumerate(points.astype(np.float32).tolist()))


def test_chi_square_quantiles_match_reference_values():
    assert [chi_square_quantile(0.95, dof) for dof in (1, 2, 12)] == pytest.approx(
        [3.841, 5.991, 21.026], 1e-3
    )


def test_full_confidence_is_exact_with_ties_invalid_rows_and_small_tiles(
    spark, vectors
):
    invalid_vectors = [
        None,
        [],
        [0.0] * 24,
        [1.0] * 5,
        *([value] + [1.0] * 23 for value in (None, nan, inf)),
    ]
    edge_case_rows = [
        *((2000 + 10 * i, vector) for i, vector in enumerate(invalid_vectors)),
        (None, vectors[1]),
        (10, vectors[10]),
    ]
    actual = search(
        spark,
        [*vectors.items(), *edge_case_rows],
        confidence=1,
        cell_values=24 * 60,
        sample_rows=60,
    )
    assert actual == brute_force.nearest(vectors, range(0, 1500, 10))


def test_recall_meets_confidence_level(spark, vectors):
    actual = search(spark, vectors.items(), confidence=0.9)
    expected = brute_force.nearest(vectors, range(0, 1500, 10))
    assert all(len(hits) == 10 for hits in actual.values())
    assert (
        np.mean(
            [
                len(set(actual[query_id]) & set(hits))
                for query_id, hits in expected.items()
            ]
        )
        >= 9
    )
    assert all(
        actual[query_id] == expected[query_id] for query_id in range(0, 1500, 30)
    )


@pytest.mark.parametrize("size", [0, 1, 4])
def test_handles_fewer_than_k_candidates(spark, vectors, size):
    subset = dict(list(vectors.items())[:size])
    assert search(spark, subset.items()) == (
        brute_force.nearest(subset, [0]) if size > 1 else {}
    )
