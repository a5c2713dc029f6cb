"""Tests for the files that queries and subcommands write in addition to the rows they return."""

import json
from concurrent.futures import ThreadPoolExecutor

import pytest

from softrec.cli import main
from softrec.plans.artifacts import Artifacts, SavedModels
from softrec.queries import evaluation, recommendations, saved_models, training
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import read_table

FAST_TRAINING_ARGS = [
    "--covariance-types",
    "diag",
    "--n-components-max",
    "3",
    "--n-init",
    "1",
    "--max-iter",
    "2",
]


@pytest.fixture
def run(spark, shop_dir, tmp_path, monkeypatch):
    """Return a function that runs a query with its output folder redirected to tmp_path."""

    def run_query(query):
        monkeypatch.setattr(f"{query.__module__}.new_folder", lambda *_: str(tmp_path))
        return query(spark, shop_dir).collect()

    return run_query


def load_saved_mixtures(spark, folder):
    artifacts = Artifacts(spark, str(folder))
    return SavedModels.load(
        Inputs(
            spark,
            saved_encoder=artifacts.path("encoder"),
            saved_models=artifacts.path("model"),
        )
    ).mixtures


def test_top_products_are_written_as_json(run, tmp_path):
    rows = sorted(row[:3] for row in run(evaluation.cluster_top_products))
    profiles = [
        json.loads(line)
        for file in tmp_path.glob("v000000/*.txt")
        for line in file.open()
    ]
    assert (
        sorted(
            (profile["cluster_id"], product["rank"], product["product_id"])
            for profile in profiles
            for product in profile["top_products"]
        )
        == rows
    )


def test_model_selection_results_are_saved(run, tmp_path):
    for row in run(saved_models.select_best_model):
        saved = json.loads(
            (tmp_path / row.selection_metric / "training_params.json").read_text()
        )
        assert saved["best_params"]["model_name"] == row.model_name
    rows, saved = run(training.grid_search_with_overrides), json.loads(
        (tmp_path / "training_params.json").read_text()
    )
    assert [result["aic"] for result in saved["all_results"]] == [
        row.aic for row in rows
    ]


@pytest.mark.parametrize(
    "query", [saved_models.refit_from_saved_model, training.fit_mixture_diag]
)
def test_fitted_models_are_saved(spark, run, tmp_path, query):
    means = sorted(row.mean for row in run(query))
    assert (
        sorted(
            mean
            for mixture in load_saved_mixtures(spark, tmp_path).values()
            for mean in mixture.means.tolist()
        )
        == means
    )


def test_export_writes_summary_totals(run, tmp_path):
    rows = run(recommendations.recommend_all_users_job)
    n_users = len({row.user_id for row in rows})
    totals = {
        "total_rows": len(rows),
        "n_users": n_users,
        "mean_per_user": len(rows) / n_users,
    }
    assert json.loads((tmp_path / "summary.json").read_text()) == totals


# Each session lists dependent commands in run order, as (command, options, glob for an expected output file).
SESSIONS = {
    "training": [
        ("preprocess", [], "encoder/*/*.parquet"),
        ("run", FAST_TRAINING_ARGS, "responses/*/*.txt"),
    ],
    "saved model": [
        ("cluster", [], "clustered_products/*/*.parquet"),
        ("evaluate", ["--artifacts", "{}"], "evaluation.json"),
        ("recommend-requests", ["--artifacts", "{}"], "answers/*/*.parquet"),
        ("serve", ["--artifacts", "{}"], "failed_calls/*/*.parquet"),
        ("stream", ["demand", "--artifacts", "{}"], "demand/*/*.parquet"),
    ],
    "registry": [
        ("release", FAST_TRAINING_ARGS, "registry/v000000/*.parquet"),
        (
            "approve",
            ["diag_3", "--registry", "{}/registry", "--at", "2026-01-01"],
            "registry/reviews/*/*.parquet",
        ),
        ("serve-registry", ["--registry", "{}/registry"], "responses/*/*.txt"),
        (
            "reject",
            ["diag_3", "--registry", "{}/registry"],
            "registry/reviews/v000001/*.parquet",
        ),
    ],
    "segments": [
        ("segment-users", ["--n-segments", "2"], "segments/v000000/*.parquet"),
        ("train-segments", FAST_TRAINING_ARGS, "model/v000001/*.parquet"),
        ("assign-segments", ["--segment-model", "{}"], "segments/v000001/*.parquet"),
        ("profile-segments", ["--segment-model", "{}"], "summary/*/*.csv"),
        (
            "recommend-by-segment",
            ["--segment-model", "{}", "--top-n", "2"],
            "recommendations/*/*.csv",
        ),
    ],
    "uploads": [
        ("load-uploads", [], "invoices/*/status=loaded/*.parquet"),
        ("recommend-all", ["--with-uploads", "{}"], "summary.json"),
        ("refresh", ["--since", "2025-12-29"], "lists/v000001/*.parquet"),
    ],
    "edits": [
        ("merge-changes", [], "products/v000000/*.parquet"),
        ("publish-changes", [], "differences/v000001/*.parquet"),
    ],
}


def test_subcommands_write_expected_outputs(spark, shop_dir, tmp_path):
    def run_session(name):
        output = tmp_path / name.replace(" ", "-")
        for command, options, expected_glob in SESSIONS[name]:
            output_args = (
                [] if command in ("approve", "reject") else ["--output", str(output)]
            )
            main(
                [
                    command,
                    "--data",
                    shop_dir,
                    *output_args,
                    *(option.format(output) for option in options),
                ]
            )
            assert any(output.glob(expected_glob)), command

    with ThreadPoolExecutor(len(SESSIONS)) as pool:
        list(pool.map(run_session, SESSIONS))
