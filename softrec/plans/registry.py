"""Model registry: the promotion gate, registered models and their approval history."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import FeatureConfig
from softrec.operators.catalogue import ProductModel
from softrec.operators.encoding import Encoder, FeatureSlot
from softrec.operators.mixture.model import Mixture
from softrec.runtime import local_table
from softrec.sources.outputs import APPEND, VersionedTable

PENDING_APPROVAL = "PendingManualApproval"
APPROVED = "Approved"
REJECTED = "Rejected"

_SCHEMA = (
    "model_id string, model_name string, baseline_bic double, approval_status string, metrics map<string, double>, "
    "covariance_type string, n_components int, converged boolean, n_iter int, "
    "weights array<double>, means array<array<double>>, covariances array<array<double>>, "
    "encoder array<struct<feature: string, label: string, center: double, spread: double>>, features string"
)
_REVIEW_SCHEMA = (
    "number int, model_id string, approval_status string, effective_at timestamp"
)


@dataclass(frozen=True)
class GateDecision:
    """A promotion gate result. A model can be registered if its reported ``bic`` does not exceed the baseline."""

    model: ProductModel
    metrics: Mapping[str, float]
    baseline_bic: float

    @property
    def accepted(self) -> bool:
        return self.metrics["bic"] <= self.baseline_bic

    def to_row(self) -> dict[str, Any]:
        """Serialize the decision, metrics and model to a row. ``model_id`` is a SHA-256 hash of the model."""
        model_fields = {
            "model_name": self.model.name,
            **self.model.mixture.to_row(),
            "encoder": [slot._asdict() for slot in self.model.encoder.slots],
        }
        return {
            **model_fields,
            "model_id": hashlib.sha256(json.dumps(model_fields).encode()).hexdigest(),
            "features": json.dumps(asdict(self.model.features)),
            "metrics": dict(self.metrics),
            "bic": self.metrics["bic"],
            "baseline_bic": self.baseline_bic,
            "accepted": self.accepted,
            "approval_status": PENDING_APPROVAL if self.accepted else None,
        }


class RegisteredModel(NamedTuple):
    """A model loaded from the registry, with its ID and metrics."""

    model_id: str
    model: ProductModel
    metrics: Mapping[str, float]


class Registry:
    """A deduplicated table of accepted models with their metrics and parameters, plus a review log under ``reviews``.

    Models are referenced by ``model_id``, or by name if it is unique. Newly registered models are pending approval.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, APPEND)
        self._reviews = VersionedTable(spark, f"{path}/reviews", APPEND)

    def register(self, decisions: Sequence[GateDecision]) -> None:
        """Add accepted models that are not yet registered, each with the strictest baseline it passed."""
        sorted_decisions = sorted(
            decisions, key=lambda decision: -decision.baseline_bic
        )
        rows = [decision.to_row() for decision in sorted_decisions if decision.accepted]
        entries = local_table(
            self._table.spark, {row["model_id"]: row for row in rows}.values(), _SCHEMA
        )
        new_entries = entries.join(self.read(), "model_id", "left_anti")
        if not new_entries.isEmpty():
            self._table.publish(new_entries.coalesce(1).write.format("parquet"))

    def read(self) -> DataFrame:
        """Return all registered models."""
        if not self._table.versions():
            return local_table(self._table.spark, [], _SCHEMA)
        return self._table.read(schema=_SCHEMA)

    def entry(self, id_or_name: str) -> RegisteredModel:
        """Load a registered model with its encoder."""
        rows = (
            self.read()
            .filter(
                (F.col("model_id") == id_or_name) | (F.col("model_name") == id_or_name)
            )
            .take(2)
        )
        if not rows:
            raise LookupError(f"{id_or_name} is not registered")
        if len(rows) > 1:
            raise LookupError(f"{id_or_name} names several models; give a model_id")
        (row,) = rows
        encoder = Encoder(tuple(FeatureSlot(*slot) for slot in row.encoder))
        features = FeatureConfig(**json.loads(row.features or "{}"))
        return RegisteredModel(
            row.model_id,
            ProductModel(row.model_name, encoder, Mixture.from_row(row), features),
            row.metrics,
        )

    def review(self, id_or_name: str, status: str, effective_at: datetime) -> None:
        """Approve or reject a registered model as of ``effective_at``. Duplicate reviews are ignored."""
        if status not in (APPROVED, REJECTED):
            raise ValueError(f"a review is {APPROVED} or {REJECTED}, not {status!r}")
        model_id = self.entry(id_or_name).model_id
        review = {
            "model_id": model_id,
            "approval_status": status,
            "effective_at": effective_at.astimezone(UTC),
        }
        if not any(review.items() <= existing.items() for existing in self._history()):
            row = local_table(
                self._table.spark,
                [{"number": self._reviews.next_version(), **review}],
                _REVIEW_SCHEMA,
            )
            self._reviews.publish(row.write.format("parquet"))

    def timeline(self) -> dict[datetime, str | None]:
        """Map each effective timestamp, in chronological order, to the ID of the model serving from that time.

        The serving model is the most recently approved one that has not since been rejected, or ``None``.
        """
        approved_ids, serving_timeline = [], {}
        for review in self._history():
            approved_ids = [
                model_id for model_id in approved_ids if model_id != review["model_id"]
            ]
            if review["approval_status"] == APPROVED:
                approved_ids.append(review["model_id"])
            serving_timeline[review["effective_at"]] = (
                approved_ids[-1] if approved_ids else None
            )
        return serving_timeline

    def _history(self) -> list[dict[str, Any]]:
        """Collect all reviews, ordered by effective time. Reviews are entered manually, so the table stays small."""
        rows = (
            self._reviews.read(schema=_REVIEW_SCHEMA).toArrow().to_pylist()
            if self._reviews.versions()
            else []
        )
        return sorted(rows, key=lambda row: (row["effective_at"], row["number"]))
