"""Restartable release pipeline: preprocess, train, evaluate, apply the promotion gate, and export recommendations."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from softrec.config import DEFAULTS, Config, override
from softrec.plans.artifacts import Artifacts
from softrec.plans.evaluate import REPORT_FILE, evaluate
from softrec.plans.preprocess import EncodedProducts, preprocess
from softrec.plans.recommend import recommend_all_users
from softrec.plans.registry import GateDecision, Registry
from softrec.plans.train import train_on
from softrec.runtime import run_concurrently
from softrec.sources import files
from softrec.sources.inputs import Inputs

logger = logging.getLogger(__name__)

RELEASE_DEFAULTS = override(DEFAULTS, training={"n_init": 5})

_COMPLETION_MARKER = "_receipt.json"


@dataclass(frozen=True)
class ReleaseResult:
    """The promotion gate decision, catalogue size and export totals of a release."""

    decision: GateDecision
    n_products: int
    total_rows: int
    n_users: int


def release(
    inputs: Inputs, output: str, config: Config = RELEASE_DEFAULTS, reuse: bool = True
) -> ReleaseResult:
    """Run each stage in its own folder under ``output``, and register the model if it passes the promotion gate.

    Recommendations are written regardless of the gate decision. With ``reuse``, a stage is skipped if it already
    completed with the same inputs and config, so new invoices alone never trigger retraining.
    """
    spark = inputs.spark
    processed_dir, artifacts_dir, eval_dir, export_dir = (
        f"{output}/{name}"
        for name in ("processed", "artifacts", "evaluation", "export")
    )
    products_fingerprint, users_fingerprint, invoices_fingerprint = run_concurrently(
        spark,
        *(
            lambda name=name: inputs.fingerprint(name)
            for name in ("products", "users", "invoices")
        ),
    )

    def run_stage(folder: str, depends_on: tuple, work: Callable[[], Any]) -> Any:
        return _run_stage(spark, folder, repr(depends_on), work, reuse)

    def train_model() -> str:
        train_on(
            EncodedProducts.load(spark, processed_dir),
            Artifacts(spark, artifacts_dir),
            config,
        )
        return uuid.uuid4().hex

    n_products = run_stage(
        processed_dir,
        (
            products_fingerprint,
            users_fingerprint,
            invoices_fingerprint,
            config.features,
        ),
        lambda: preprocess(inputs, processed_dir, config.features).count,
    )
    training_id = run_stage(
        artifacts_dir,
        (products_fingerprint, config.features, config.training),
        train_model,
    )
    clustering = Artifacts(spark, artifacts_dir).load_clustering()
    processed_inputs = Inputs(
        spark, users=f"{processed_dir}/users", invoices=f"{processed_dir}/invoices"
    )
    sample_limit = config.evaluation.silhouette_sample_limit
    _, totals = run_concurrently(
        spark,
        lambda: run_stage(
            eval_dir,
            (training_id, sample_limit),
            lambda: evaluate(clustering, eval_dir, sample_limit),
        ),
        lambda: run_stage(
            export_dir,
            (
                training_id,
                users_fingerprint,
                invoices_fingerprint,
                config.batch,
                config.recommendation,
            ),
            lambda: recommend_all_users(
                processed_inputs, clustering, export_dir, config
            ).totals(),
        ),
    )

    metrics = files.read_json(spark, f"{eval_dir}/{REPORT_FILE}")["metrics"]
    entropy = metrics.pop("cluster_entropy")
    decision = GateDecision(
        clustering.model, {**metrics, **entropy}, config.evaluation.baseline_bic
    )
    Registry(spark, f"{output}/registry").register([decision])
    return ReleaseResult(decision, n_products, totals["total_rows"], totals["n_users"])


def _run_stage(
    spark: SparkSession,
    folder: str,
    depends_on: str,
    work: Callable[[], Any],
    reuse: bool,
) -> Any:
    """Run a stage, or reuse its result if its completion marker matches. The marker is cleared while the stage runs."""
    path = f"{folder}/{_COMPLETION_MARKER}"
    marker = _read_completion_marker(spark, path) if reuse else {}
    if marker.get("depends_on") == depends_on:
        logger.info("reusing %s", folder)
        return marker["result"]
    files.write_json(spark, path, {})
    result = work()
    files.write_json(spark, path, {"depends_on": depends_on, "result": result})
    return result


def _read_completion_marker(spark: SparkSession, path: str) -> dict[str, Any]:
    try:
        return files.read_json(spark, path) if files.exists(spark, path) else {}
    except json.JSONDecodeError:
        logger.warning("%s was cut off by a stop; its stage runs again", path)
        return {}
