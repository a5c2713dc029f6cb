"""Tests comparing the search index with brute-force scoring, for single-block and multi-level tree layouts."""

import pickle

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from softrec.operators.search import scores
from softrec.operators.search.index import Exclusions, SearchIndex
from softrec.operators.search.layout import KDTree, spatial_order
from softrec.operators.search.ranking import top_k_indices
from softrec.operators.search.scores import GaussianTerm, KeyRule
from softrec.operators.search.tree import IndexLimits

N_ITEMS, N_SEARCHES = 3000, 150

INDEX_LAYOUTS = {
    "one block": IndexLimits(),
    "one block by shuffle": IndexLimits(broadcast_bytes=0),
    "one page by broadcast": IndexLimits(block_rows=200, beam_growth=2),
    "one page": IndexLimits(block_rows=200, broadcast_bytes=0),
    "cut by bytes": IndexLimits(block_bytes=100_000, broadcast_bytes=0),
    "deep tree": IndexLimits(block_rows=80, page_bits=3, beam_growth=4),
    "excerpt of one block": IndexLimits(broadcast_bytes=150_000, sample_searches=20),
    "excerpt with merged boxes": IndexLimits(
        block_rows=300, beam_growth=2, broadcast_bytes=40_000, sample_searches=20
    ),
}


@pytest.fixture(scope="module")
def problem():
    """Generate random items (a third duplicate one high-scoring item) and searches with filters and exclusions."""
    rng = np.random.default_rng(1)
    items = {
        "id": np.array([f"item-{i}" for i in rng.permutation(N_ITEMS)]),
        "a": rng.random(N_ITEMS),
        "b": rng.random(N_ITEMS).round(1),
        "center": rng.lognormal(3, 1, N_ITEMS),
        "colour": rng.choice(
            ["red", "green", "blue", "rare"], N_ITEMS, p=[0.5, 0.3, 0.198, 0.002]
        ),
    }
    for name, value in {"a": 0.99, "b": 1.0, "center": 20.0, "colour": "red"}.items():
        items[name][: N_ITEMS // 3] = value
    searches = {
        "number": np.arange(N_SEARCHES),
        "owner": np.where(
            np.arange(N_SEARCHES) % 3,
            rng.choice(["light", "nobody"], N_SEARCHES),
            "heavy",
        ),
        "wa": rng.choice([0.0, 1.0, -0.5, 0.3], N_SEARCHES),
        "wb": rng.choice([0.0, 0.7, -1.0], N_SEARCHES),
        "gain": rng.choice([0.0, 0.5, -0.5], N_SEARCHES),
        "mean": rng.lognormal(3, 1, N_SEARCHES),
        "width": rng.choice([300.0, 500.0], N_SEARCHES),
        "lowest": rng.choice([0.0, 20.0, 150.0], N_SEARCHES),
        "highest": rng.choice([20.0, 1e6], N_SEARCHES),
        "only": rng.choice([None, None, "green", "rare", "absent"], N_SEARCHES),
        "liked": rng.choice([None, "blue", "red"], N_SEARCHES),
        "bonus": rng.choice([0.2, -0.2], N_SEARCHES),
        "size": rng.choice([0, 1, 10, 130], N_SEARCHES),
    }
    exclusion_masks = {
        "heavy": rng.random(N_ITEMS) < 0.95,
        "light": rng.random(N_ITEMS) < 0.02,
    }
    return items, searches, exclusion_masks


def brute_force_search(items, search, exclusion_masks):
    score = search["wa"] * items["a"] + search["wb"] * items["b"]
    score += search["bonus"] * (items["colour"] == search["liked"])
    score += search["gain"] * np.exp(
        -0.5 * ((items["center"] - search["mean"]) / search["width"]) ** 2
    )
    eligible = (items["center"] >= search["lowest"]) & (
        items["center"] <= search["highest"]
    )
    eligible &= (search["only"] is None) | (items["colour"] == search["only"])
    eligible &= ~exclusion_masks.get(search["owner"], np.zeros(N_ITEMS, bool))
    ranked_hits = sorted(
        zip(score[eligible], items["id"][eligible]),
        key=lambda hit: (-round(hit[0], 12), hit[1]),
    )
    return ranked_hits[: search["size"]]


def run_searches(spark, problem, limits, slack=0.0):
    items, searches, exclusion_masks = problem
    a, b, center, colour = map(F.col, ("a", "b", "center", "colour"))
    item = scores.item(
        [a, b], [a, b, F.log(center) / 4], GaussianTerm(center), [colour, colour]
    )
    index = SearchIndex(
        spark.createDataFrame(pa.table(items)).select("id", "colour", item),
        N_ITEMS,
        limits,
    )
    search = scores.search(
        [F.col("wa"), F.col("wb")],
        F.col("size"),
        bell=GaussianTerm(F.col("mean"), F.col("width"), F.col("gain")),
        rules=[KeyRule.only(F.col("only")), KeyRule(F.col("liked"), F.col("bonus"))],
        center_range=(F.col("lowest"), F.col("highest")),
        slack=slack,
    )
    pairs = [
        {"owner": owner, "id": str(item_id)}
        for owner, mask in exclusion_masks.items()
        for item_id in items["id"][mask]
    ]
    exclusions = Exclusions(
        index.pack(spark.createDataFrame(pa.Table.from_pylist(pairs)))
    )
    return index.search(
        spark.createDataFrame(pa.table(searches)).select("*", search), exclusions
    ).collect()


@pytest.mark.parametrize("layout", INDEX_LAYOUTS)
def test_search_matches_brute_force(spark, problem, layout):
    items, _, exclusion_masks = problem
    rows = run_searches(spark, problem, INDEX_LAYOUTS[layout])
    assert sorted(row.number for row in rows) == list(range(N_SEARCHES))
    for row in rows:
        expected = brute_force_search(items, row, exclusion_masks)
        assert [hit.id for hit in row.hits] == [item_id for _, item_id in expected]
        assert [hit.score for hit in row.hits] == pytest.approx(
            [score for score, _ in expected], abs=1e-13
        )
        assert all(row.only in (None, hit.colour) for hit in row.hits)


@pytest.mark.parametrize("layout", ["one block", "one page"])
def test_approximate_search_preserves_hit_count_and_misses_only_within_slack(
    spark, problem, layout
):
    items, _, exclusion_masks = problem
    for row in run_searches(spark, problem, INDEX_LAYOUTS[layout], slack=0.1):
        expected = brute_force_search(items, row, exclusion_masks)
        assert len(row.hits) == len(expected)
        missed_scores = [
            score
            for score, item_id in expected
            if item_id not in {hit.id for hit in row.hits}
        ]
        assert all(
            score <= row.hits[-1].score + 0.1 * abs(row.hits[-1].score) + 1e-9
            for score in missed_scores
        )


def test_approximate_search_results_match_for_broadcast_and_shuffle(spark, problem):
    broadcast_hits, shuffle_hits = (
        {
            row.number: [hit.id for hit in row.hits]
            for row in run_searches(spark, problem, limits, slack=0.1)
        }
        for limits in (
            IndexLimits(block_rows=700),
            IndexLimits(block_rows=700, broadcast_bytes=0),
        )
    )
    assert broadcast_hits == shuffle_hits


def test_most_searches_avoid_shuffle_when_index_exceeds_broadcast_limit(
    spark, monkeypatch
):
    rng = np.random.default_rng(2)
    n_items = 20_000
    n_searches = 2500
    values = rng.random((n_items, 2))
    weights = rng.random((n_searches, 2))
    a, b = F.col("a"), F.col("b")

    def create_df(rows):
        return spark.createDataFrame(
            pa.table({"number": np.arange(len(rows)), "a": rows[:, 0], "b": rows[:, 1]})
        )

    items_df = create_df(values).select(
        F.col("number").cast("string"), "a", scores.item([a, b], [a, b])
    )
    index = SearchIndex(
        items_df, n_items, IndexLimits(block_rows=2500, broadcast_bytes=400_000)
    )
    assert not index.is_broadcast

    shuffle_counts = []
    broadcast_sizes = []
    original_wave = SearchIndex._wave
    original_broadcast = spark.sparkContext.broadcast

    def wave_spy(self, searches_df, *args):
        shuffle_counts.append(searches_df.count())
        return original_wave(self, searches_df, *args)

    def broadcast_spy(value):
        broadcast_sizes.append(len(pickle.dumps(value)))
        return original_broadcast(value)

    monkeypatch.setattr(SearchIndex, "_wave", wave_spy)
    monkeypatch.setattr(spark.sparkContext, "broadcast", broadcast_spy)
    rows = index.search(
        create_df(weights).select("number", scores.search([a, b], 3))
    ).collect()
    assert sum(shuffle_counts) <= n_searches / 20 and sum(broadcast_sizes) <= 400_000
    assert sorted(row.number for row in rows) == list(range(n_searches))
    for row in rows:
        top_indices = np.argpartition(-values @ weights[row.number], range(3))[:3]
        assert [(hit.number, hit.a) for hit in row.hits] == [
            (str(i), values[i, 0]) for i in top_indices
        ]


def test_exclusions_pack_into_one_row_per_owner_except_hot_keys(spark, monkeypatch):
    monkeypatch.setattr("softrec.operators.joins.ROWS_PER_LANE", 100)
    items_df = spark.range(1000).select(
        F.col("id").cast("string"), scores.item([F.col("id")], [F.col("id")])
    )
    index = SearchIndex(items_df, 1000, IndexLimits(block_rows=100))
    light_df = spark.range(49, 1000, 50)
    heavy_df = spark.range(1, 1000)
    pairs_df = light_df.selectExpr("'light' owner", "string(id) id").union(
        heavy_df.selectExpr("'heavy'", "string(id)")
    )
    packed_df = index.pack(pairs_df)
    row_counts = dict(packed_df.groupBy("owner").count().collect())
    assert row_counts["light"] == 1 and row_counts["heavy"] > 1

    results_df = index.search(
        pairs_df.select("owner").distinct().select("owner", scores.search([1.0], 2)),
        Exclusions(packed_df),
    )
    hits_by_owner = {
        row.owner: [hit.id for hit in row.hits] for row in results_df.collect()
    }
    assert hits_by_owner == {"light": ["998", "997"], "heavy": ["0"]}


def test_empty_index_returns_no_hits(spark):
    items_df = spark.range(0).select(
        F.col("id").cast("string"), scores.item([1.0], [1.0])
    )
    searches_df = spark.range(2).select("id", scores.search([1.0], 3))
    assert [
        row.hits for row in SearchIndex(items_df, 0).search(searches_df).collect()
    ] == [[], []]


def test_ties_break_by_smallest_id_when_tolerance_is_below_float_precision(spark):
    # The leaf containing the highest-scoring item has the largest IDs and is scored first.
    sales = F.when(F.col("id") == 999, 2e6).otherwise(1e6)
    items_df = spark.range(700, 1000).select(
        F.col("id").cast("string"), scores.item([sales], [F.col("id")])
    )
    (row,) = (
        SearchIndex(items_df, 300)
        .search(spark.range(1).select("id", scores.search([1.0], 3)))
        .collect()
    )
    assert [hit.id for hit in row.hits] == ["999", "700", "701"]


def test_keys_match_by_value_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(F, "xxhash64", lambda *_: F.lit(7))
    colour = F.get(F.lit(["red", "blue", None, "green"]), "id")
    items_df = spark.range(3).select(
        F.col("id").cast("string"), scores.item([1.0], [1.0], keys=[colour])
    )
    searches_df = spark.range(4).select(
        "id", scores.search([1.0], 5, rules=[KeyRule.only(colour)])
    )
    actual = {
        row.id: [hit.id for hit in row.hits]
        for row in SearchIndex(items_df, 3).search(searches_df).collect()
    }
    assert actual == {0: ["0"], 1: ["1"], 2: ["0", "1", "2"], 3: []}


def test_scores_within_tolerance_are_tied():
    hit_scores = np.array([0.5, 0.5 + 9e-13, 0.5 + 1e-9, 0.1, 0.2])
    top_indices = top_k_indices(
        np.array([0, 0, 0, 1, 1]),
        hit_scores,
        np.array([1, 2, 3, 0, 1]),
        np.array([3, 1]),
    )
    assert top_indices.tolist() == [2, 0, 1, 4]


def test_kd_tree_fitted_on_sample_partitions_evenly_with_one_hot_features():
    rng = np.random.default_rng(0)
    points = np.column_stack(
        [rng.random((50_000, 2)), np.eye(3)[rng.integers(0, 3, 50_000)]]
    )
    _, sizes = np.unique(
        KDTree.fit(points[:3000], 60).locate(points), return_counts=True
    )
    assert 40 <= len(sizes) <= 60 and sizes.max() < 2000


def test_spatial_order_groups_clusters_and_is_stable_for_duplicates():
    points = np.tile([[0.0, 0], [5, 0], [0, 9]], (8, 1))
    assert spatial_order(points, 4).tolist() == [
        *range(0, 24, 3),
        *range(1, 24, 3),
        *range(2, 24, 3),
    ]
