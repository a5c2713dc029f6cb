"""Soft cluster memberships for DataFrames with a ``features`` column."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from softrec.functions.arrow import from_matrix, to_matrix
from softrec.operators.mixture.model import Mixture

_SCHEMA = (
    "probs array<double>, primary_cluster int, cluster_prob double, log_density double"
)
MEMBERSHIP_COLUMNS = ("probs", "primary_cluster", "cluster_prob", "log_density")

# Matrix multiplication rounds unaligned trailing columns differently. Pad so equal vectors give bit-identical results.
_ALIGNMENT = 256


def membership(mixture: Mixture) -> Column:
    """Return a struct column of membership probabilities, the most likely cluster, its probability and the log density.

    Ties go to the lowest cluster index.
    """

    @F.arrow_udf(_SCHEMA)
    def posterior(features: pa.Array) -> pa.Array:
        padded = np.pad(
            to_matrix(features).T.copy(), ((0, 0), (0, -len(features) % _ALIGNMENT))
        )
        probs, log_density = (
            values[..., : len(features)] for values in mixture.posterior(padded)
        )
        columns = [
            from_matrix(probs.T),
            probs.argmax(axis=0).astype(np.int32),
            probs.max(axis=0),
            log_density,
        ]
        return pa.StructArray.from_arrays(columns, MEMBERSHIP_COLUMNS)

    return posterior("features")


def with_memberships(df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the ``membership`` fields as columns, replacing any existing columns with the same names."""
    scored_df = df.drop(*MEMBERSHIP_COLUMNS).withColumn(
        "membership", membership(mixture)
    )
    return scored_df.select("*", "membership.*").drop("membership")


def memberships_by_model(df: DataFrame, mixtures: Mapping[str, Mixture]) -> DataFrame:
    """Explode each row into one row per ``model_name``, with that model's ``membership`` fields."""
    by_model = F.map_from_arrays(
        F.lit(list(mixtures)), F.array(*map(membership, mixtures.values()))
    )
    scored_df = df.select("*", F.explode(by_model).alias("model_name", "membership"))
    return scored_df.select("*", "membership.*").drop("membership")


def migration_counts(
    df: DataFrame, current_mixture: Mixture, other_mixtures: Mapping[str, Mixture]
) -> DataFrame:
    """Count the rows in each current cluster that would be assigned to each cluster of each other model."""
    current_df = df.select(
        "features", membership(current_mixture)["primary_cluster"].alias("from_cluster")
    )
    migrations_df = memberships_by_model(current_df, other_mixtures).withColumnRenamed(
        "primary_cluster", "to_cluster"
    )
    counts_df = migrations_df.groupBy("model_name", "from_cluster", "to_cluster").agg(
        F.count("*").alias("n_products")
    )
    cluster_size = F.sum("n_products").over(
        Window.partitionBy("model_name", "from_cluster")
    )
    return counts_df.withColumn("share", F.col("n_products") / cluster_size)
