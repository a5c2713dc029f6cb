"""Tests for batch job outputs, failure handling and reruns."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from softrec.config import DEFAULTS, FeatureConfig, override
from softrec.plans import release as release_plan
from softrec.plans.artifacts import Artifacts, Clustering, SavedModels
from softrec.plans.end_to_end import run_end_to_end
from softrec.plans.ingest import merge_changes
from softrec.plans.preprocess import EncodedProducts, preprocess
from softrec.plans.registry import GateDecision, Registry
from softrec.queries.sql import load_statement
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import read_table
from tests import shop
from tests.comparison import assert_same_table, run_sql

FAST_SETTINGS = override(
    DEFAULTS,
    training={
        "covariance_types": "diag",
        "n_components_max": 3,
        "n_init": 1,
        "max_iter": 3,
    },
)


def test_preprocess_copies_passthrough_tables_and_overwrites_output(
    spark, inputs, shop_tables, tmp_path
):
    preprocess(inputs, str(tmp_path))
    price_only_config = FeatureConfig(
        ["price"], ["price_bucket"], [0, 100, 1e9], ["low", "high"]
    )
    rerun_result = preprocess(inputs, str(tmp_path), price_only_config)
    loaded = EncodedProducts.load(spark, str(tmp_path))
    assert (loaded.encoder, loaded.count) == (rerun_result.encoder, rerun_result.count)
    assert [slot.label for slot in loaded.encoder.slots] == ["", "high", "low"]
    assert {len(row.features) for row in loaded.products.collect()} == {3}
    for name in ("users", "invoices"):
        copied_df = read_table(spark, str(tmp_path / name))
        assert (
            copied_df.count() == len(shop_tables[name])
            and copied_df.exceptAll(inputs.read(name)).isEmpty()
        )


def test_preprocess_rejects_duplicate_products(spark, shop_tables, tmp_path):
    products = pa.concat_tables(
        [
            shop_tables["products"],
            shop.create_table_like(shop_tables["products"], [shop.product("edge")]),
        ]
    )
    data_dir = shop.write_tables(
        tmp_path / "data", {**shop_tables, "products": products}
    )
    with pytest.raises(ValueError, match="edge"):
        preprocess(Inputs(spark, data_dir), str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_load_rejects_missing_model_and_mismatched_encoder(
    spark, inputs, shop_tables, tmp_path
):
    with pytest.raises(LookupError, match="full_99"):
        SavedModels.load(inputs, ["full_99"])
    data_dir = shop.write_tables(
        tmp_path,
        {**shop_tables, "saved_encoder": shop_tables["saved_encoder"].slice(0, 19)},
    )
    with pytest.raises(ValueError, match="19 slots"):
        Clustering.from_saved(Inputs(spark, data_dir))


def test_skip_training_requires_artifacts_and_does_not_modify_them(
    spark, inputs, shop_dir, tmp_path
):
    with pytest.raises(FileNotFoundError, match="encoder"):
        run_end_to_end(inputs, str(tmp_path), skip_training=True)

    Artifacts(spark, str(tmp_path / "artifacts")).save_clustering(
        Clustering.from_saved(inputs)
    )
    mtimes_before = {
        path: path.stat().st_mtime_ns for path in (tmp_path / "artifacts").rglob("*")
    }
    required_paths = {
        name: f"{shop_dir}/{name}.parquet" for name in ("invoices", "rec_requests")
    }
    result = run_end_to_end(
        Inputs(spark, **required_paths),
        str(tmp_path),
        skip_training=True,
        skip_evaluation=True,
    )
    assert (
        result.report is None
        and not (tmp_path / "evaluation.json").exists()
        and result.answers.count()
    )
    assert mtimes_before == {
        path: path.stat().st_mtime_ns for path in (tmp_path / "artifacts").rglob("*")
    }


def test_release_resumes_and_reruns_only_changed_stages(
    spark, shop_tables, tmp_path, monkeypatch
):
    data_dir = shop.write_tables(tmp_path / "data", shop_tables)
    output_dir = str(tmp_path / "out")
    executed_stages = set()
    failing_stages = set()

    def patch_stage(name):
        original = getattr(release_plan, name)

        def spy(*args):
            executed_stages.add(name)
            if name in failing_stages:
                raise OSError("the cluster went away")
            return original(*args)

        monkeypatch.setattr(release_plan, name, spy)

    def run_release(config=FAST_SETTINGS, **options):
        executed_stages.clear()
        return release_plan.release(
            Inputs(spark, data_dir), output_dir, config, **options
        )

    for name in ("preprocess", "train_on", "evaluate", "recommend_all_users"):
        patch_stage(name)
    registry = Registry(spark, f"{output_dir}/registry")

    failing_stages.add("recommend_all_users")
    with pytest.raises(OSError):
        run_release()
    failing_stages.clear()
    rejected_release = run_release(
        override(FAST_SETTINGS, evaluation={"baseline_bic": -1e12})
    )
    assert executed_stages == {"recommend_all_users"}
    assert (
        not rejected_release.decision.accepted
        and rejected_release.total_rows > 0
        and registry.read().isEmpty()
    )

    assert (
        run_release().decision.metrics == rejected_release.decision.metrics
        and not executed_stages
    )
    shop.write_tables(Path(data_dir), {"users": shop_tables["users"].slice(0, 5)})
    assert (
        run_release().total_rows < rejected_release.total_rows
        and executed_stages == {"preprocess", "recommend_all_users"}
    )
    assert [row.metrics["bic"] for row in registry.read().collect()] == [
        rejected_release.decision.metrics["bic"]
    ]

    failing_stages.add("preprocess")
    with pytest.raises(OSError):
        run_release(reuse=False)


def test_registry_records_each_accepted_model_once(spark, inputs, tmp_path):
    saved_models = SavedModels.load(inputs)
    registry = Registry(spark, str(tmp_path))
    full_model = saved_models.model("full_3")
    diag_model = saved_models.model("diag_3")
    registry.register(
        [
            GateDecision(full_model, {"bic": 5.0}, 5.0),
            GateDecision(full_model, {"bic": 5.0}, 9.0),
        ]
    )
    registry.register(
        [
            GateDecision(full_model, {"bic": 5.0}, 7.0),
            GateDecision(diag_model, {"bic": 7.01}, 7.0),
        ]
    )
    assert registry.read().select("model_name", "baseline_bic").collect() == [
        ("full_3", 5.0)
    ]


def test_merge_changes_handles_out_of_order_and_replayed_batches(
    spark, shop_dir, shop_tables, tmp_path
):
    newest_first = shop_tables["product_changes"].sort_by(
        [("changed_at", "descending")]
    )
    for batch_id, batch in enumerate(
        [newest_first[::2], newest_first[1::2], newest_first[1::2]]
    ):
        changes_dir = shop.write_tables(
            tmp_path / f"edits-{batch_id}", {"product_changes": batch}
        )
        merged_df = merge_changes(
            Inputs(spark, shop_dir, product_changes=changes_dir), str(tmp_path)
        )
    assert_same_table(
        merged_df.toArrow(),
        run_sql(load_statement("merge_catalogue_changes"), shop_dir),
    )
    assert (
        Inputs(spark, products=str(tmp_path / "products")).read("products").count()
        == merged_df.count()
    )


def test_truncated_manifest_keeps_previous_model_active(
    spark, inputs, tmp_path, monkeypatch
):
    saved_models = SavedModels.load(inputs)
    artifacts = Artifacts(spark, str(tmp_path))
    artifacts.save(saved_models.encoder, {"old": saved_models.mixtures["full_3"]})

    def write_truncated_json(_, path, document):
        Path(path).write_text(json.dumps(document)[:20])
        raise OSError("the machine went down")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("softrec.sources.files.write_json", write_truncated_json)
        artifacts.save(saved_models.encoder, {"new": saved_models.mixtures["diag_4"]})
    assert artifacts.load_model().name == "old"
    artifacts.save(saved_models.encoder, {"new": saved_models.mixtures["diag_4"]})
    assert artifacts.load_model().name == "new"
