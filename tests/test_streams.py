"""Test streaming jobs with out-of-order input split across three files and a restart that replays the last batch.

The last file is a backfill with a modification time one month earlier than the others.
"""

import os
import time
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from numpy.testing import assert_allclose
from softrec.operators.changes import apply_changes, get_latest_changes
from softrec.operators.features import ProductPreprocessor
from softrec.operators.joins import lookup
from softrec.operators.strategies import resolve_strategies
from softrec.plans.artifacts import Clustering
from softrec.queries import streams
from softrec.queries.sql import load_statement
from softrec.sources.inputs import Inputs
from softrec.streaming import invoices as invoice_streams
from softrec.streaming.calls import monitor_traffic
from softrec.streaming.invoices import track_demand, track_profiles
from softrec.streaming.products import OnlineMixture, assign_changes
from softrec.streaming.runner import Trigger
from tests import shop, textbook
from tests.comparison import assert_same_rows, assert_same_table, run_sql
from tests.endpoint import deduplicate_calls, parse_call_items

SINGLE_FILE_TRIGGER = Trigger(files_per_batch=1)


@pytest.fixture(scope="module")
def clustering(spark, shop_dir) -> Clustering:
    return Clustering.from_saved(Inputs(spark, shop_dir))


@pytest.fixture
def interrupted(spark, shop_dir, shop_tables, tmp_path):
    def run_with_restart(table: str, job):
        source = tmp_path / "arriving"
        output = tmp_path / "output"
        source.mkdir()
        rows = shop_tables[table]
        parts = np.array_split(np.random.default_rng(0).permutation(len(rows)), 3)
        for number in (0, 1):
            pq.write_table(rows.take(parts[number]), source / f"{number}.parquet")
        job(Inputs(spark, shop_dir, **{table: str(source)}), str(output))

        # Simulate a crash after the second batch is written but before Spark commits it to the checkpoint.
        for commit_file in ("1", ".1.crc", "1.crc", ".1.crc.crc"):
            (output / "checkpoint" / "commits" / commit_file).unlink(missing_ok=True)
        pq.write_table(rows.take(parts[2]), source / "2.parquet")
        os.utime(source / "2.parquet", (time.time() - 30 * 86_400,) * 2)
        return job(Inputs(spark, shop_dir, **{table: str(source)}), str(output))

    return run_with_restart


def test_profiles(interrupted, clustering, shop_dir):
    catalogue = clustering.catalogue()
    profiles = interrupted(
        "invoices",
        lambda inputs, output: track_profiles(
            inputs, catalogue, output, SINGLE_FILE_TRIGGER
        ),
    )
    assert_same_table(
        profiles.toArrow(), run_sql(load_statement("stream_user_profiles"), shop_dir)
    )


def test_late_hot_key_triggers_replanning(
    spark, clustering, shop_tables, as_if_huge, tmp_path, monkeypatch
):
    source = tmp_path / "arriving"
    plans = []
    original_run_stream = invoice_streams.run_stream
    source.mkdir()
    skewed_invoices = shop.create_table_like(
        shop_tables["invoices"],
        [shop.make_line_item(f"u{number}", "twin-a") for number in range(30)],
    )

    def run_and_check_plan(df, *args):
        plans.append(df._jdf.queryExecution().analyzed().toString())
        pq.write_table(skewed_invoices, source / "0.parquet")
        is_outdated = args[-1]
        return original_run_stream(df, *args) and not is_outdated()

    monkeypatch.setattr(invoice_streams, "run_stream", run_and_check_plan)
    profiles = track_profiles(
        Inputs(spark, invoices=str(source)),
        clustering.catalogue(),
        str(tmp_path / "output"),
    )
    assert ["n_lanes" in plan for plan in plans] == [False, True]
    assert profiles.filter("n_lines = 1 AND n_products = 1").count() == 30


@pytest.mark.parametrize("n_lines", [2, 30], ids=["even", "hot"])
def test_micro_batch_does_not_shuffle_large_lookup_table(
    spark, shop_tables, as_if_huge, tmp_path, capsys, n_lines
):
    source, stock_values = tmp_path / "arriving", []
    source.mkdir()
    lines = [shop.make_line_item(f"u{number}", "7") for number in range(n_lines)]
    pq.write_table(
        shop.create_table_like(shop_tables["invoices"], lines), source / "0.parquet"
    )
    inputs = Inputs(spark, invoices=str(source))
    lookup_table = spark.range(100).selectExpr(
        "string(id) AS product_id", "id * 2 AS stock"
    )
    joined = lookup(
        inputs.stream("invoices"),
        lookup_table,
        "product_id",
        100,
        like=inputs.arrived("invoices"),
    )
    writer = joined.writeStream.foreachBatch(
        lambda batch, _: stock_values.extend(row.stock for row in batch.collect())
    )
    query = (
        writer.trigger(availableNow=True)
        .option("checkpointLocation", str(tmp_path / "checkpoint"))
        .start()
    )
    query.awaitTermination()
    query.explain()
    assert (
        capsys.readouterr()
        .out.partition("Initial Plan")[0]
        .count("Exchange hashpartitioning")
        == 1
    )
    assert stock_values == [14] * n_lines


def test_demand(interrupted, clustering, shop_dir):
    catalogue = clustering.catalogue()
    demand = interrupted(
        "invoices",
        lambda inputs, output: track_demand(
            inputs, catalogue, output, SINGLE_FILE_TRIGGER
        ),
    )
    assert_same_table(
        demand.toArrow(),
        run_sql(load_statement("stream_cluster_daily_demand"), shop_dir),
    )


def test_assignments(interrupted, clustering, shop_dir):
    model = clustering.model
    assignments = interrupted(
        "product_changes",
        lambda inputs, output: assign_changes(
            inputs, model, output, SINGLE_FILE_TRIGGER
        ),
    )
    assert_same_table(
        assignments.toArrow(),
        run_sql(load_statement("stream_product_assignment"), shop_dir),
    )


def test_traffic(spark, interrupted, inputs, shop_dir, shop_tables):
    known_strategies = resolve_strategies(inputs.read("custom_strategies"))
    calls_by_hour = defaultdict(list)
    for call in deduplicate_calls(shop_tables["endpoint_calls"]):
        calls_by_hour[
            call["called_at"].replace(minute=0, second=0, microsecond=0)
        ].append(parse_call_items(call))
    expected = []
    for hour, calls in calls_by_hour.items():
        items = [item for call in calls for item in call if item["item_no"]]
        valid_items = [
            item
            for item in items
            if not item["error"] and item["user_id"] and (item["top_n"] or 0) >= 0
        ]
        expected.append(
            {
                "hour_start": hour,
                "n_calls": len(calls),
                "n_failed_calls": sum(map(len, calls)) - len(items),
                "n_items": len(items),
                "n_rejected": len(items) - len(valid_items),
                "n_strategy_replaced": sum(
                    item["strategy"] not in (None, *known_strategies)
                    for item in valid_items
                ),
                "n_users": len({item["user_id"] for item in valid_items}),
            }
        )
    traffic = interrupted(
        "endpoint_calls",
        lambda stream_inputs, output: monitor_traffic(
            stream_inputs, output, SINGLE_FILE_TRIGGER
        ),
    )
    assert_same_rows(traffic.toArrow().to_pylist(), expected)
    assert_same_rows(
        streams.stream_call_traffic(spark, shop_dir).toArrow().to_pylist(), expected
    )


def test_online_mixture_fits_updated_catalogue(
    spark, interrupted, inputs, shop_dir, clustering
):
    model = clustering.model
    products, changes = inputs.read_all("products", "product_changes")
    updated_products = model.encoder.encode(
        ProductPreprocessor.fit(products).apply(
            apply_changes(products, get_latest_changes(changes))
        )
    )
    points = np.array([row.features for row in updated_products.collect()])

    resumed = interrupted(
        "product_changes",
        lambda stream_inputs, output: OnlineMixture(
            stream_inputs, model, output
        ).follow(SINGLE_FILE_TRIGGER),
    )
    for rows in (
        resumed.collect(),
        streams.stream_online_mixture(spark, shop_dir).collect(),
    ):
        parameters = {
            f"{name}s": np.array([row[name] for row in rows])
            for name in ("weight", "mean", "covariance")
        }
        updated_model = {"covariance_type": "full", **parameters}
        assert sum(row.mass for row in rows) == pytest.approx(len(points))
        assert_allclose(
            updated_model["weights"] @ updated_model["means"],
            points.mean(axis=0),
            atol=1e-8,
        )
        assert textbook.log_likelihood(updated_model, points) > textbook.log_likelihood(
            model.mixture.to_row(), points
        )


def test_online_mixture_recovers_after_extreme_outlier_is_deleted(
    spark, shop_tables, clustering, tmp_path
):
    inliers = [
        shop.product(f"p{number}", price=10.0 + number, rating=1.0 + number % 5)
        for number in range(30)
    ]
    tables = {
        "products": shop.create_table_like(
            shop_tables["products"], [*inliers, shop.product("typo", popularity=10**12)]
        ),
        "product_changes": shop.create_table_like(
            shop_tables["product_changes"],
            [shop.make_product_change(1, "typo", 1, deleted=True)],
        ),
    }
    inputs = Inputs(spark, shop.write_tables(tmp_path / "data", tables))
    rows = (
        OnlineMixture(inputs, clustering.model, str(tmp_path / "output"))
        .follow()
        .collect()
    )
    popularity_variances = [
        np.reshape(row.covariance, (20, 20))[2, 2] for row in rows if row.weight > 0
    ]
    assert_allclose(popularity_variances, 1e-6, atol=1e-12)
