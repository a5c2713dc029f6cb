"""Feature vector encoding: standardised numeric features followed by one-hot encoded categorical features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.functions.columns import aggregate_rows, nested_literal
from softrec.runtime import collect_bounded, run_concurrently, local_table
from softrec.sources.schemas import SCHEMAS

# An encoder is held in memory, and one vector of this many slots takes 8 MB.
MAX_SLOTS = 1_000_000


class FeatureSlot(NamedTuple):
    """One dimension of the feature vector: a scaled numeric feature or the one-hot indicator for a label."""

    feature: str
    label: str = ""
    center: float = 0.0
    spread: float = 1.0


@dataclass(frozen=True)
class Encoder:
    """The layout and scaling of a feature vector."""

    slots: tuple[FeatureSlot, ...]

    @classmethod
    def fit(
        cls, rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str] = ()
    ) -> Encoder:
        """Fit each numeric column's mean and population stddev, and each categorical column's sorted labels."""
        dtypes = dict(rows.dtypes)
        invalid_cols = [
            name for name in numeric if dtypes.get(name, "string") == "string"
        ]
        invalid_cols += [name for name in categorical if dtypes.get(name) != "string"]
        if invalid_cols:
            raise ValueError(
                f"features are missing, or numeric where text is needed or the reverse: {invalid_cols}"
            )
        numeric_slots, categorical_slots = run_concurrently(
            rows.sparkSession,
            lambda: _fit_numeric_slots(rows, numeric) if numeric else [],
            lambda: (
                _fit_categorical_slots(rows, categorical, MAX_SLOTS - len(numeric))
                if categorical
                else []
            ),
        )
        return cls((*numeric_slots, *categorical_slots))

    @classmethod
    def from_table(cls, table: DataFrame) -> Encoder:
        """Deserialize an encoder from the output of ``to_table``."""
        rows = sorted(
            collect_bounded(
                table.select("slot", *FeatureSlot._fields), MAX_SLOTS, "encoder slots"
            )
        )
        if not rows or [row.slot for row in rows] != list(range(len(rows))):
            raise ValueError(
                "the encoder is empty, or its slots do not count from 0 without gaps"
            )
        return cls(tuple(FeatureSlot(*row[1:]) for row in rows))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the encoder to a DataFrame with one row per slot."""
        rows = [
            {"slot": index, **slot._asdict()} for index, slot in enumerate(self.slots)
        ]
        return local_table(spark, rows, SCHEMAS["saved_encoder"].ddl)

    @property
    def width(self) -> int:
        return len(self.slots)

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add the ``features`` column. An unseen label is encoded as all zeros for its feature."""
        string_cols = {name for name, data_type in rows.dtypes if data_type == "string"}
        parts = []
        for label_col, slots in groupby(
            self.slots,
            lambda slot: slot.feature if slot.feature in string_cols else None,
        ):
            if label_col:
                parts.append(_one_hot_encode(label_col, [slot.label for slot in slots]))
            else:
                parts.append(
                    F.array(
                        *(
                            (F.col(slot.feature) - slot.center) / slot.spread
                            for slot in slots
                        )
                    )
                )
        return rows.withColumn("features", F.concat(*parts))

    def is_unseen(self, feature: str) -> Column:
        """Flag labels of a categorical feature that were not seen during fitting."""
        return ~F.col(feature).isin(
            [slot.label for slot in self.slots if slot.feature == feature]
        )


def build_drift_report(
    rows: DataFrame,
    encoder: Encoder,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Report drift from the encoder's training data: numeric distribution shifts, and new or missing labels."""
    numeric_stats = _compute_numeric_moments(rows, numeric).withColumn(
        "label", F.lit("")
    )
    current = numeric_stats.unionByName(
        _count_labels(rows, categorical), allowMissingColumns=True
    ).alias("today")
    baseline = encoder.to_table(rows.sparkSession).alias("before")
    status = (
        F.when(F.col("slot").isNull(), "new")
        .when(F.col("count").isNull(), "gone")
        .otherwise("kept")
    )
    return current.join(baseline, ["feature", "label"], "full").select(
        "feature",
        "label",
        status.alias("status"),
        F.coalesce("count", F.lit(0)).alias("n_products"),
        (
            (F.col("today.center") - F.col("before.center")) / F.col("before.spread")
        ).alias("mean_shift"),
        (F.col("today.spread") / F.col("before.spread")).alias("spread_ratio"),
    )


def _one_hot_encode(feature: str, labels: Sequence[str]) -> Column:
    """One-hot encode a categorical column. The expression tree has the same size regardless of cardinality."""
    position = F.coalesce(
        F.array_position(nested_literal(labels, "array<string>"), F.col(feature)),
        F.lit(0),
    ).cast("int")
    zeros = [0.0] * len(labels)
    return F.slice(
        nested_literal([*zeros, 1.0, *zeros], "array<double>"),
        len(labels) + 2 - position,
        len(labels),
    )


def _compute_numeric_moments(rows: DataFrame, numeric: Sequence[str]) -> DataFrame:
    def build_moment_exprs(name: str) -> dict[str, Column]:
        is_constant = F.min(name) == F.max(name)
        return {
            "feature": F.lit(name),
            "center": F.when(is_constant, F.min(name))
            .otherwise(F.avg(name))
            .cast("double"),
            "spread": F.when(is_constant, 1.0).otherwise(F.stddev_pop(name)),
            "count": F.count("*"),
        }

    return aggregate_rows(rows, map(build_moment_exprs, numeric))


def _fit_numeric_slots(rows: DataFrame, numeric: Sequence[str]) -> list[FeatureSlot]:
    moments = _compute_numeric_moments(rows, numeric).collect()
    if any(row.center is None for row in moments):
        raise ValueError("an encoder cannot be fitted without rows")
    return [FeatureSlot(row.feature, "", row.center, row.spread) for row in moments]


def _count_labels(rows: DataFrame, categorical: Sequence[str]) -> DataFrame:
    labels = rows.unpivot([], list(categorical), "feature", "label").dropna()
    return labels.groupBy("feature", "label").count()


def _fit_categorical_slots(
    rows: DataFrame, categorical: Sequence[str], limit: int
) -> list[FeatureSlot]:
    labels = collect_bounded(
        _count_labels(rows, categorical), limit, "distinct labels to encode"
    )
    slots = [FeatureSlot(row.feature, row.label) for row in labels]
    return sorted(slots, key=lambda slot: (categorical.index(slot.feature), slot.label))
