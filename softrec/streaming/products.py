"""Streaming jobs that assign changed products to clusters and incrementally update the mixture model.

Both jobs freeze the imputation values, price range and encoder so that clusters stay comparable over time.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from softrec.operators.catalogue import ProductModel
from softrec.operators.changes import get_latest_changes
from softrec.operators.features import ProductPreprocessor
from softrec.operators.joins import KeySet
from softrec.operators.mixture.memberships import with_memberships
from softrec.operators.mixture.model import Mixture, masses
from softrec.operators.mixture.points import Points
from softrec.runtime import local_table, materialize, materialize_counted
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import KeyedTable, VersionedTable
from softrec.sources.schemas import SCHEMAS
from softrec.streaming.runner import AVAILABLE_NOW, Trigger, run_stream

# Mass below this threshold is rounding error left over from removing a cluster's last product.
_MIN_CLUSTER_MASS = 1e-3
# Removing an extreme outlier causes catastrophic cancellation. Recompute moments that shrink by more than this factor.
_MAX_CANCELLATION_RATIO = 1e3


def assign_changes(
    inputs: Inputs, model: ProductModel, output: str, trigger: Trigger = AVAILABLE_NOW
) -> DataFrame:
    """Update and return ``assignments``: each product's cluster as of its latest change."""
    preprocessor = ProductPreprocessor.fit(inputs.read("products"), model.features)
    table = KeyedTable(inputs.spark, f"{output}/assignments", ["product_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upserts_df, deletes_df = _split_upserts_and_deletes(
            materialize(batch_df), preprocessor
        )
        assignments_df = model.assign(upserts_df).select(
            "product_id",
            "change_id",
            "price_bucket",
            "primary_cluster",
            "cluster_prob",
            "log_density",
        )
        table.upsert(_with_tombstones(assignments_df, deletes_df), batch_id)

    changes_df = inputs.stream("product_changes", trigger.files_per_batch)
    run_stream(get_latest_changes(changes_df), "update", process_batch, output, trigger)
    return table.read()


class OnlineMixture:
    """A mixture model updated from catalogue changes using incremental EM (Neal and Hinton, 1998).

    ``members`` stores each product's feature vector and membership probabilities. Each micro-batch subtracts its
    products' previous contributions from the accumulated moments, adds the new ones, and runs the M-step. The
    mixture therefore always reflects the full updated catalogue, while only changed products are reassigned. Each
    version of ``models`` is a single row with the ``saved_models`` columns plus the moments.
    """

    def __init__(self, inputs: Inputs, model: ProductModel, output: str) -> None:
        self._inputs = inputs
        self._model = model
        self._output = output
        self._preparation = ProductPreprocessor.fit(
            inputs.read("products"), model.features
        )
        self._members = KeyedTable(inputs.spark, f"{output}/members", ["product_id"])
        self._models = VersionedTable(inputs.spark, f"{output}/models")

    def follow(self, trigger: Trigger = AVAILABLE_NOW) -> DataFrame:
        """Process the change stream and return one row per cluster with its parameters, mass and mean drift."""
        if not self._models.versions():
            products_df = self._preparation.apply(self._inputs.read("products"))
            self._members.upsert(
                self._contributions(products_df, self._model.mixture), 0
            )
            self._publish(
                self._moments(
                    self._members.read(before=1), self._preparation.n_products
                ),
                0,
            )
        changes_df = self._inputs.stream("product_changes", trigger.files_per_batch)
        run_stream(
            get_latest_changes(changes_df),
            "update",
            self._update,
            self._output,
            trigger,
        )

        mixture, moments = self._version(max(self._models.versions()))
        mean_shifts = np.linalg.norm(mixture.means - self._model.mixture.means, axis=1)
        rows = [
            {**row, "mass": mass, "mean_shift": shift}
            for row, mass, shift in zip(
                mixture.cluster_rows(), masses(moments), mean_shifts, strict=True
            )
        ]
        schema = "cluster_id int, mass double, weight double, mean array<double>, covariance array<double>"
        return local_table(self._inputs.spark, rows, f"{schema}, mean_shift double")

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        version, (batch_df, changed_keys) = batch_id + 1, KeySet.store(
            batch_df, "product_id"
        )
        mixture, moments = self._version(batch_id)
        upserts_df, deletes_df = _split_upserts_and_deletes(batch_df, self._preparation)
        new_df = materialize(self._contributions(upserts_df, mixture))
        self._members.upsert(_with_tombstones(new_df, deletes_df), version)
        previous_df = self._members.read(
            version, lambda members_df: changed_keys.select(members_df, "product_id")
        )
        retractions_df = previous_df.withColumn(
            "probs", F.transform("probs", lambda prob: -prob)
        )
        deltas_df, n_rows = materialize_counted(
            _prefix_product_ids(retractions_df, "-").union(
                _prefix_product_ids(new_df, "+")
            )
        )
        updated_moments = moments + self._moments(deltas_df, n_rows)
        if (
            np.abs(moments).max()
            > _MAX_CANCELLATION_RATIO * np.abs(updated_moments).max()
        ):
            updated_moments = self._moments(
                *materialize_counted(self._members.read(version + 1))
            )
        self._publish(updated_moments, version)

    def _contributions(self, preprocessed_df: DataFrame, mixture: Mixture) -> DataFrame:
        encoded_df = self._model.encoder.encode(preprocessed_df)
        return with_memberships(encoded_df, mixture).select(
            "product_id", "features", "probs"
        )

    def _moments(self, contributions_df: DataFrame, n_rows: int) -> np.ndarray:
        """Compute moments about the initial model's means, which stay fixed so moments are additive across batches."""
        base_mixture = self._model.mixture
        if n_rows == 0:
            return base_mixture.moments(np.empty((base_mixture.width, 0)))
        stacked_df = contributions_df.withColumn(
            "features", F.concat("features", "probs")
        )
        aggregators = {
            "moments": lambda block: base_mixture.moments(
                block[: base_mixture.width], block[base_mixture.width :]
            )
        }
        return Points(stacked_df, "product_id", n_rows).sum(aggregators)["moments"]

    def _publish(self, moments: np.ndarray, version: int) -> None:
        is_active = masses(moments)[:, None] > _MIN_CLUSTER_MASS
        mixture = (
            self._model.mixture.maximise(moments * is_active)
            if is_active.any()
            else self._model.mixture
        )
        row = {
            "model_name": self._model.name,
            "run": version,
            **mixture.to_row(),
            "moments": moments.tolist(),
        }
        schema = f"{SCHEMAS['saved_models'].ddl}, moments array<array<double>>"
        self._models.write_batch(
            local_table(self._inputs.spark, [row], schema), version
        )

    def _version(self, version: int) -> tuple[Mixture, np.ndarray]:
        row = self._models.read([version]).first()
        return Mixture.from_row(row), np.array(row.moments)


def _split_upserts_and_deletes(
    changes_df: DataFrame, preprocessor: ProductPreprocessor
) -> tuple[DataFrame, DataFrame]:
    """Split the latest changes into preprocessed products to upsert and product IDs to delete."""
    is_removed = F.col("deleted") | (preprocessor.fills.filled()["price"] <= 0)
    return preprocessor.apply(changes_df.filter(~is_removed)), changes_df.filter(
        is_removed
    ).select("product_id")


def _with_tombstones(upserts_df: DataFrame, deletes_df: DataFrame) -> DataFrame:
    tombstones_df = deletes_df.withColumn("removed", F.lit(True))
    return upserts_df.withColumn("removed", F.lit(False)).unionByName(
        tombstones_df, allowMissingColumns=True
    )


def _prefix_product_ids(contributions_df: DataFrame, prefix: str) -> DataFrame:
    return contributions_df.withColumn(
        "product_id", F.concat(F.lit(prefix), "product_id")
    )
