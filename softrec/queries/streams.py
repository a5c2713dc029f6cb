"""Streaming jobs. Each processes all available input, then returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softrec.config import COMPONENTS
from softrec.plans.artifacts import PRODUCTION_MODEL, Clustering, SavedModels
from softrec.plans.serve import Service
from softrec.runtime import new_folder
from softrec.sources.inputs import Inputs
from softrec.streaming.calls import monitor_traffic, score_calls
from softrec.streaming.invoices import track_demand, track_profiles
from softrec.streaming.products import OnlineMixture, assign_changes


def stream_call_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score incoming endpoint calls with exactly-once semantics."""
    inputs = Inputs(spark, data_dir)
    service = Service(inputs, Clustering.from_saved(inputs))
    return score_calls(inputs, service, new_folder(spark, "call-scoring")).drop(
        *COMPONENTS
    )


def stream_call_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count endpoint calls, failures, requests, rejections and distinct users per hour."""
    return monitor_traffic(Inputs(spark, data_dir), new_folder(spark, "call-traffic"))


def stream_user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each buyer's cluster vector and price statistics as invoice lines arrive."""
    inputs = Inputs(spark, data_dir)
    return track_profiles(
        inputs, Clustering.from_saved(inputs).catalogue(), new_folder(spark, "profiles")
    )


def stream_cluster_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate invoice line counts and revenue by day and cluster. Late-arriving invoices update past days."""
    inputs = Inputs(spark, data_dir)
    return track_demand(
        inputs, Clustering.from_saved(inputs).catalogue(), new_folder(spark, "demand")
    )


def stream_product_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new and updated products to clusters using the production model."""
    inputs = Inputs(spark, data_dir)
    model = SavedModels.load(inputs, [PRODUCTION_MODEL]).model(PRODUCTION_MODEL)
    return assign_changes(inputs, model, new_folder(spark, "assignments"))


def stream_online_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally adapt the production model to catalogue changes and return the resulting clusters."""
    inputs = Inputs(spark, data_dir)
    model = SavedModels.load(inputs, [PRODUCTION_MODEL]).model(PRODUCTION_MODEL)
    return OnlineMixture(inputs, model, new_folder(spark, "online-mixture")).follow()
