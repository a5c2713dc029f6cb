"""Tests for shuffle volume when tables are too large to broadcast. All test data is synthetic."""

import gzip
import json
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from softrec.operators import joins
from softrec.operators.catalogue import Catalogue
from softrec.operators.product_index import ProductIndex
from softrec.operators.recommender import Recommender, with_request_defaults
from softrec.operators.search import scores
from softrec.operators.search.index import Exclusions, SearchIndex
from softrec.operators.search.tree import IndexLimits
from softrec.operators.search.visits import VisitHandler
from softrec.plans import publish
from softrec.plans.artifacts import Artifacts, Clustering
from softrec.plans.end_to_end import run_end_to_end
from softrec.sources.outputs import read_json_lines


def get_shuffled_columns(df, capsys):
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    df.explain("formatted")
    inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def create_catalogue(spark, memberships):
    """Build a catalogue with the given cluster memberships and sequential product IDs starting at 0."""
    columns = {
        "number": np.arange(len(memberships)),
        "probs": memberships.tolist(),
        "cluster": memberships.argmax(1),
    }
    products = spark.createDataFrame(pa.table(columns)).selectExpr(
        "string(number) product_id",
        "'tools' category",
        "double(1 + number % 50) price",
        "probs",
        "int(cluster) primary_cluster",
        "double(number % 7) popularity",
        "double(number % 5) rating",
        "double(number % 11) discount_pct",
        "'2024-01-01' created_at",
    )
    return Catalogue.of(products, memberships.shape[1])


@pytest.fixture(scope="module")
def large_shop(spark):
    """Return a recommender whose index is too large to broadcast, and its 300 users."""
    catalogue = create_catalogue(
        spark, np.random.default_rng(5).dirichlet([0.2, 0.2, 0.2], 1000)
    )
    index = ProductIndex(
        catalogue, limits=IndexLimits(broadcast_bytes=100_000, sample_searches=20)
    )
    invoices = spark.range(900).selectExpr(
        "string(id % 300) user_id", "string(id) product_id", "double(id % 50) price"
    )
    return Recommender.of(index, invoices), spark.range(300).selectExpr(
        "string(id) user_id"
    )


@pytest.fixture
def sampled_frames(monkeypatch):
    """Capture the DataFrames from which searches are sampled to select an index subset."""
    captured_dfs = []
    original_excerpt_for = SearchIndex._excerpt_for

    def spy_excerpt_for(self, searches):
        captured_dfs.append(searches)
        return original_excerpt_for(self, searches)

    monkeypatch.setattr(SearchIndex, "_excerpt_for", spy_excerpt_for)
    return captured_dfs


def check_rare_key_search(spark, size):
    """Check 30 searches for a rare key when none of the roughly 20 blocks can be pruned by its bounding box."""
    item_id = F.col("id")
    key = F.when(item_id < 5, "rare").otherwise(item_id.cast("string"))
    items = spark.range(8000).select(
        item_id.cast("string").alias("name"),
        scores.item([item_id], [item_id], keys=[key]),
    )
    index = SearchIndex(
        items, 8000, IndexLimits(block_rows=400, beam_growth=64, broadcast_bytes=0)
    )
    owners = spark.range(30).selectExpr("string(id) owner", "string(id % 5) name")
    searches = owners.select(
        "owner", scores.search([1.0], size, rules=[scores.KeyRule.only(F.lit("rare"))])
    )
    actual = dict(
        index.search(searches, Exclusions(index.pack(owners)))
        .select("owner", "hits.name")
        .collect()
    )
    assert actual == {
        str(owner): [name for name in "43210" if int(name) != owner % 5][:size]
        for owner in range(30)
    }


def check_nearest_on_circle(spark, limits, n_items=6000, n_searches=1500):
    """Check nearest-neighbour search on a circle, excluding owned items. Together, the searches cover every leaf."""
    rng = np.random.default_rng(3)
    angle = F.col("angle")
    item_angles = rng.random(n_items) * 2 * np.pi
    search_angles = rng.random(n_searches) * 2 * np.pi
    nearest = np.argsort(-np.cos(search_angles[:, None] - item_angles), axis=1)[:, :4]
    ids = np.arange(n_items).astype(str)
    owners = np.arange(n_searches).astype(str)
    point = [F.cos(angle), F.sin(angle)]

    items = spark.createDataFrame(pa.table({"id": ids, "angle": item_angles}))
    index = SearchIndex(items.select("*", scores.item(point, point)), n_items, limits)
    assert not index.is_broadcast
    owned = index.pack(
        spark.createDataFrame(pa.table({"owner": owners, "id": ids[nearest[:, 0]]}))
    )
    searches = spark.createDataFrame(
        pa.table({"owner": owners, "angle": search_angles})
    )
    rows = index.search(
        searches.select("owner", scores.search(point, 3)), Exclusions(owned)
    ).collect()
    assert sorted(row.owner for row in rows) == sorted(owners)
    for row in rows:
        expected = [
            (ids[item], item_angles[item]) for item in nearest[int(row.owner), 1:]
        ]
        assert [(hit.id, hit.angle) for hit in row.hits] == expected


def test_searches_spanning_multiple_index_subsets_are_not_shuffled_to_blocks(
    spark, monkeypatch
):
    shuffled_counts = []
    original_wave = SearchIndex._wave

    def spy_wave(self, lists, *args):
        shuffled_counts.append(lists.count())
        return original_wave(self, lists, *args)

    monkeypatch.setattr(SearchIndex, "_wave", spy_wave)
    check_nearest_on_circle(
        spark,
        IndexLimits(block_rows=1000, broadcast_bytes=200_000, sample_searches=500),
    )
    assert sum(shuffled_counts) < 100


@pytest.mark.parametrize("rows_per_lane", [3, 250_000])
def test_pairs_are_deduplicated_and_shuffled_once_for_item_join(
    spark, as_if_huge, monkeypatch, capsys, rows_per_lane
):
    monkeypatch.setattr(joins, "ROWS_PER_LANE", rows_per_lane)
    items = spark.range(5).selectExpr("string(id) id", "id weight")
    index = SearchIndex(items.select("id", scores.item([1.0], [1.0])), 5)
    pairs = spark.range(210).selectExpr("string(id % 3) owner", "string(id % 7) id")
    monkeypatch.setattr("softrec.operators.search.index.materialize", lambda df: df)
    packed = index.pack(
        pairs, item_columns=items, aggregates=[F.sum("weight").alias("weight")]
    )
    assert (
        sum("owner" in columns for columns in get_shuffled_columns(packed, capsys)) == 2
    )
    assert sorted(packed.select("owner", "weight").collect()) == [
        ("0", 10),
        ("1", 10),
        ("2", 10),
    ]


def test_few_searches_do_not_shuffle_blocks(spark, monkeypatch):
    monkeypatch.delattr(VisitHandler, "at_their_nodes")
    check_nearest_on_circle(
        spark, IndexLimits(block_rows=1000, broadcast_bytes=200_000), n_searches=50
    )


def test_item_details_are_joined_only_for_hits(spark, monkeypatch):
    joined_counts = []

    def spy_lookup(facts, table, *args, **kwargs):
        joined_counts.append(table.count())
        return joins.lookup(facts, table, *args, **kwargs)

    monkeypatch.setattr("softrec.operators.search.index.lookup", spy_lookup)
    check_nearest_on_circle(spark, IndexLimits(broadcast_bytes=0), n_searches=50)
    assert 0 < joined_counts[-1] < 200


def test_key_set_too_large_to_broadcast_still_prefilters_table(spark, as_if_huge):
    _, user_keys = joins.KeySet.store(
        spark.range(0, 200_000, 4).selectExpr("string(id) user_id"), "user_id"
    )
    lines = spark.range(400_000).selectExpr("string(id % 200000) buyer", "id")
    filtered = user_keys.narrow(lines, "buyer")
    assert not user_keys.is_small and filtered.columns == lines.columns
    assert (
        filtered.filter("id % 4 = 0").count() == 100_000 and filtered.count() < 103_000
    )


def test_exclusions_are_shuffled_once_despite_hot_key(spark, as_if_huge, capsys):
    searches = spark.range(40).selectExpr("if(id = 0, 'quiet', 'busy') owner", "id")
    hot_keys = joins.HotKeys.find(searches, "owner")
    rows = [("busy", [(0, b"a")]), ("busy", [(1, b"b")]), ("quiet", [(1, b"c")])]
    bitmaps = spark.createDataFrame(
        rows, "owner string, bitmaps array<struct<node: bigint, excluded: binary>>"
    )
    joined = Exclusions(bitmaps, hot_keys).attach_all(
        hot_keys.spread(searches, "owner"), n_blocks=2
    )
    assert (
        sum(
            bool({"bitmaps", "excluded"} & columns)
            for columns in get_shuffled_columns(joined, capsys)
        )
        == 1
    )
    assert [row.excluded for row in joined.orderBy("id").collect()] == [{1: b"c"}] + [
        {0: b"a", 1: b"b"}
    ] * 39


def test_max_affinity_evaluates_each_user_once_for_large_catalogue(spark):
    memberships = np.random.default_rng(5).dirichlet([1, 1], 1000)
    n_udf_calls = spark.sparkContext.accumulator(0)
    limits = IndexLimits(broadcast_bytes=40_000, sample_searches=20)

    @F.udf("array<double>")
    def build_user_vector(user_id):
        n_udf_calls.add(1)
        return [user_id / 40, 1 - user_id / 40]

    users = spark.range(40).select(build_user_vector("id").alias("user_vec"))
    rows = (
        ProductIndex(create_catalogue(spark, memberships), limits=limits)
        .with_max_affinity(users)
        .collect()
    )
    vectors, max_affinities = zip(*rows, strict=True)
    assert max_affinities == pytest.approx(
        (np.array(vectors) @ memberships.T).max(axis=1), rel=0, abs=1e-14
    )
    assert len(rows) == n_udf_calls.value == 40


def test_small_search_batch_shuffles_only_most_visited_blocks(spark, monkeypatch):
    shuffled_block_counts = []
    original_shuffle = VisitHandler.at_their_nodes

    def spy_shuffle(self, visits, *args, **kwargs):
        shuffled_block_counts.append(visits.select("node").distinct().count())
        return original_shuffle(self, visits, *args, **kwargs)

    monkeypatch.setattr(VisitHandler, "at_their_nodes", spy_shuffle)
    check_nearest_on_circle(
        spark, IndexLimits(block_rows=500, broadcast_bytes=25_000), n_searches=100
    )
    assert 0 < sum(shuffled_block_counts) <= 5


def test_index_subset_selection_joins_profiles_only_for_sampled_requests(
    large_shop, sampled_frames
):
    recommender, users = large_shop
    baseline = Recommender.of(
        ProductIndex(recommender.index.catalogue), recommender.invoices
    )
    actual, expected = (
        sorted(
            variant.recommend(with_request_defaults(users))
            .select("user_id", "rank", "product_id")
            .collect()
        )
        for variant in (recommender, baseline)
    )
    assert actual == expected and len(actual) == 3000
    assert [df.count() for df in sampled_frames] == [20]


def test_diff_shuffles_old_recommendations_once(spark, as_if_huge, monkeypatch, capsys):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 2)
    schema = "user_id string, rank int, product_id string, final_score double"
    old = spark.createDataFrame(
        [("u", 1, "0", 0.9), ("u", 2, "1", 0.8), ("u", 3, "gone", 0.7)], schema
    )
    new = spark.createDataFrame([("u", 1, "2", 0.6), ("u", 2, "0", 0.5)], schema)
    differences = publish._differences(old, new, create_catalogue(spark, np.eye(4)))
    assert (
        sum(
            "old_rank" in columns
            for columns in get_shuffled_columns(differences, capsys)
        )
        == 1
    )
    assert sorted(differences.collect()) == [
        ("u", "0", "kept", 1, 2, 0.5),
        ("u", "1", "displaced", 2, None, None),
        ("u", "2", "added", None, 1, 0.6),
        ("u", "gone", "withdrawn", 3, None, None),
    ]


def test_exclusions_are_joined_once_per_search_regardless_of_blocks_visited(
    spark, monkeypatch
):
    joined_counts = []
    original_join = joins.HotKeys.join

    def spy_join(self, facts, *args):
        if "search" in facts.columns:
            joined_counts.append(facts.count())
        return original_join(self, facts, *args)

    monkeypatch.setattr(joins.HotKeys, "join", spy_join)
    check_rare_key_search(spark, size=3)
    assert max(joined_counts) == 30


def test_visits_without_hits_are_dropped_before_aggregation(spark, monkeypatch):
    df_class = type(spark.range(0))
    input_counts = []
    original_group_by = df_class.groupBy

    def spy_group_by(self, *keys):
        if {"search_no", "hits"} <= set(self.columns):
            input_counts.append(self.count())
        return original_group_by(self, *keys)

    monkeypatch.setattr(df_class, "groupBy", spy_group_by)
    check_rare_key_search(spark, size=10)
    assert 30 <= max(input_counts) <= 90


def test_final_search_round_drops_search_terms(spark, monkeypatch):
    has_terms, original_wave = [], SearchIndex._wave

    def spy_wave(self, *args):
        results = original_wave(self, *args)
        has_terms.append("terms" in results.schema["search"].dataType.names)
        return results

    monkeypatch.setattr(SearchIndex, "_wave", spy_wave)
    check_rare_key_search(spark, size=2)
    assert has_terms == [True, False]


def test_excluded_item_is_shuffled_only_for_its_index_subset(spark, monkeypatch):
    bitmap_counts = []
    original_attach_all = Exclusions.attach_all

    def spy_attach_all(self, searches, n_blocks):
        if "hits" in searches.columns:
            bitmap_counts.append(self.bitmaps.select(F.inline("bitmaps")).count())
        return original_attach_all(self, searches, n_blocks)

    monkeypatch.setattr(Exclusions, "attach_all", spy_attach_all)
    check_nearest_on_circle(
        spark,
        IndexLimits(block_rows=1000, broadcast_bytes=200_000, sample_searches=500),
    )
    assert len(bitmap_counts) > 1 and sum(bitmap_counts) <= 1500


def test_million_key_prefilter_has_few_false_positives(spark):
    user_keys = joins.KeySet(
        spark.range(0, 2_000_000, 2).selectExpr("string(id) user_id"), is_small=False
    )
    filtered = user_keys.narrow(
        spark.range(200_000).selectExpr("string(id) user_id", "id % 2 = 0 asks"),
        "user_id",
    )
    n_true_positives, n_false_positives = filtered.agg(
        F.count_if("asks"), F.count_if(~F.col("asks"))
    ).first()
    assert n_true_positives == 100_000 and n_false_positives < 1500


def test_large_run_writes_all_responses_compressed(spark, inputs, tmp_path):
    Artifacts(spark, str(tmp_path / "artifacts")).save_clustering(
        Clustering.from_saved(inputs)
    )
    fields = {"request_id": "id", "user_id": "string(id)", "top_n": "int(id % 4) - 1"}
    copies = spark.range(10_001).crossJoin(inputs.read("rec_requests").limit(1))
    requests = copies.withColumns(
        {name: F.expr(value) for name, value in fields.items()}
    ).drop("id")
    run_end_to_end(
        inputs.with_tables(rec_requests=requests),
        str(tmp_path),
        skip_training=True,
        skip_evaluation=True,
    )

    responses = read_json_lines(
        spark, str(tmp_path / "responses"), "request_id bigint, error string"
    ).collect()
    assert sorted(responses) == [
        (i, None if i % 4 else "negative_top_n") for i in range(10_001)
    ]
    (n_characters,) = (
        spark.read.text(str(tmp_path / "responses/v000000"))
        .agg(F.sum(F.length("value")))
        .first()
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("responses/*/part-*"))
        < n_characters / 5
    )
