"""Tests for configuration, the CLI and the shared folder."""

import json
from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest

from softrec.cli import main
from softrec.config import DEFAULTS, Weights, override
from softrec.functions.numbers import round_half_away, round_scalar
from softrec.runtime import local_table, new_folder, shared_folder, switched

SETTINGS_YAML = """
training:
  covariance_types: [tied, diag]
  n_components_max: 9
  n_init: 1
  max_iter: 2
recommendation:
  reason_thresholds: {top_seller: 0.5}
  strategies:
    thrifty: {discount_score: 1}
"""


@pytest.fixture
def settings_file(tmp_path) -> str:
    (tmp_path / "settings.yaml").write_text(SETTINGS_YAML)
    return str(tmp_path / "settings.yaml")


def test_settings_file_overrides_only_specified_keys(settings_file):
    config = DEFAULTS.load(settings_file)
    assert (config.training.covariance_types, config.training.seed) == (
        ("tied", "diag"),
        42,
    )
    assert config.recommendation.reason_thresholds.top_seller == 0.5
    assert config.recommendation.strategies == {
        **DEFAULTS.recommendation.strategies,
        "thrifty": Weights(0, 0, 0, 0, 1),
    }


@pytest.mark.parametrize(
    "values",
    [
        {"training": {"selection_metric": "accuracy"}},
        {"training": {"covariance_types": "full, oval"}},
        {"training": {"n_components_min": 8}},
        {"training": {"speed": 1}},
        {"features": {"price_bins": [0, 1]}},
        {"recommendation": {"default_strategy": "absent"}},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        override(DEFAULTS, **values)


@pytest.mark.parametrize("digits", [2, 4, 6])
def test_rounds_half_away_from_zero(spark, digits):
    integers = [start + step for start in (0, 10**6, 10**12) for step in range(500)]
    ties = [Decimal(10 * integer + 5).scaleb(-digits - 1) for integer in integers]
    decimals = [
        *ties,
        *(-tie for tie in ties),
        *(tie - Decimal(1).scaleb(-digits - 2) for tie in ties),
    ]
    expected = [
        float(value.quantize(Decimal(1).scaleb(-digits), ROUND_HALF_UP))
        for value in decimals
    ]
    assert [round_scalar(float(value), digits) for value in decimals] == expected
    df = local_table(
        spark, [{"value": float(value)} for value in decimals], "value double"
    )
    assert [
        row[0] for row in df.select(round_half_away(df.value, digits)).collect()
    ] == expected


def test_cli_train_then_recommend(spark, shop_dir, settings_file, tmp_path, capsys):
    common_args = ["--data", shop_dir, "--config", settings_file]
    main(
        [
            "train",
            *common_args,
            "--output",
            str(tmp_path),
            "--n-components-max",
            "3",
            "--selection-metric",
            "aic",
        ]
    )
    best = json.loads(capsys.readouterr().out)
    assert (best["n_components"], best["selection_metric"]) == (3, "aic")
    assert best["covariance_type"] in ("tied", "diag")

    request_args = ["--user-id", "once", "--strategy", "thrifty", "--top-n", "2"]
    main(
        [
            "recommend",
            *common_args,
            "--artifacts",
            str(tmp_path / "artifacts"),
            *request_args,
        ]
    )
    response = json.loads(capsys.readouterr().out)
    assert (response["strategy"], response["n_recommendations"]) == ("thrifty", 2)
    assert response["recommendations"][0]["final_score"] == 1


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    assert new_folder(spark, "test").startswith(shared_folder(spark))
    assert new_folder(spark, "test") != new_folder(spark, "test")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_spark_conf_is_restored_when_last_context_exits(spark):
    conf_key = "spark.sql.cbo.enabled"
    first = switched(spark, conf_key)
    second = switched(spark, conf_key)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "true"
    assert spark.conf.get(conf_key) == "false"
