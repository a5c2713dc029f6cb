"""Customer segmentation by recency, frequency and spend (RFM): training, assignment, profiles and recommendations."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.functions.columns import nested_literal
from softrec.plans import segments
from softrec.plans.segments import SegmentModel
from softrec.runtime import local_table, new_folder
from softrec.sources.inputs import Inputs
from softrec.sources.schemas import SCHEMAS

LAST_TRAINING = datetime(2025, 7, 1, tzinfo=UTC)


def segment_users_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-segment model, and return each customer's membership probabilities as written."""
    return segments.segment_users(
        Inputs(spark, data_dir), new_folder(spark, "segments")
    )


def train_customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three to seven segments, save the model with the lowest BIC, and return every fit with the scaler values."""
    model_dir = new_folder(spark, "segment-model")
    selection = segments.train_segments(Inputs(spark, data_dir), model_dir)
    slots = SegmentModel.load(spark, model_dir).scaling.slots
    scaling = {
        "centers": [slot.center for slot in slots],
        "spreads": [slot.spread for slot in slots],
    }
    rows = [
        {
            **candidate.to_row(),
            **scaling,
            "n_customers": candidate.fit.n_points,
            "selected": candidate is selection.best,
        }
        for candidate in selection.candidates
    ]
    schema = (
        "n_components int, n_customers bigint, log_likelihood double, bic double, aic double, converged boolean, "
        "n_iter int, selected boolean, centers array<double>, spreads array<double>, "
        "weights array<double>, means array<array<double>>, covariances array<array<double>>"
    )
    return local_table(spark, rows, schema)


def profile_customer_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a segment model, then report each segment's size, spend, top products and silhouette."""
    inputs = Inputs(spark, data_dir)
    return segments.profile_segments(
        inputs, _train_and_load_model(inputs), new_folder(spark, "segment-profiles")
    )


def recommend_by_segment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a segment model, then return each user's top ten unpurchased products by segment popularity."""
    inputs = Inputs(spark, data_dir)
    return segments.recommend_by_segment(
        inputs, _train_and_load_model(inputs), new_folder(spark, "segment-lists")
    )


def assign_customer_segments(
    spark: SparkSession, data_dir: str, trained_at: datetime = LAST_TRAINING
) -> DataFrame:
    """Train on invoices received before ``trained_at``, and return each customer's current and previous segment."""
    inputs = Inputs(spark, data_dir)
    output_dir = new_folder(spark, "segments")
    training_invoices = inputs.read("invoices", "received_at").filter(
        F.col("received_at") < trained_at
    )
    previous = segments.segment_users(
        inputs.with_tables(invoices=training_invoices), output_dir
    )
    model = SegmentModel.load(spark, output_dir)
    current = segments.assign_segments(inputs, model, output_dir)
    parameters = model.mixture.to_row()
    types = SCHEMAS["saved_models"].types
    return current.join(
        previous.selectExpr("user_id", "cluster_id AS previous_cluster_id"),
        "user_id",
        "left",
    ).select(
        "user_id",
        "features",
        F.col("previous_cluster_id").isNull().alias("is_new"),
        "previous_cluster_id",
        "cluster_id",
        "probability",
        "probs",
        *(
            nested_literal(parameters[name], types[name]).alias(name)
            for name in ("weights", "means", "covariances")
        ),
    )


def _train_and_load_model(inputs: Inputs) -> SegmentModel:
    model_dir = new_folder(inputs.spark, "segment-model")
    segments.train_segments(inputs, model_dir)
    return SegmentModel.load(inputs.spark, model_dir)
