"""End-to-end pipeline: train, evaluate and serve the queued recommendation requests."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from softrec.config import DEFAULTS, Config
from softrec.operators.catalogue import ProductModel
from softrec.plans.artifacts import Artifacts
from softrec.plans.evaluate import evaluate
from softrec.plans.serve import Service, queued_requests, recommend_requests
from softrec.plans.train import train
from softrec.runtime import run_concurrently
from softrec.sources.inputs import Inputs


@dataclass(frozen=True)
class PipelineResult:
    """The model used, its evaluation report (``None`` if skipped) and the saved recommendations."""

    model: ProductModel
    report: dict[str, Any] | None
    answers: DataFrame


def run_end_to_end(
    inputs: Inputs,
    output: str,
    config: Config = DEFAULTS,
    skip_training: bool = False,
    skip_evaluation: bool = False,
) -> PipelineResult:
    """Run training, evaluation and recommendation.

    The model and clustered products are always loaded from ``<output>/artifacts``, whether this run or an earlier
    one wrote them.
    """
    requests = queued_requests(inputs)
    if not skip_training:
        train(inputs, output, config)
    clustering = Artifacts(inputs.spark, f"{output}/artifacts").load_clustering()
    report, recommendations = run_concurrently(
        inputs.spark,
        lambda: (
            None
            if skip_evaluation
            else evaluate(clustering, output, config.evaluation.silhouette_sample_limit)
        ),
        lambda: recommend_requests(
            Service(inputs, clustering, config.recommendation), requests, output
        ),
    )
    return PipelineResult(clustering.model, report, recommendations)
