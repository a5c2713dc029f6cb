"""Clean raw products: impute missing values, then drop products without a positive price."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.functions.columns import aggregate_rows
from softrec.functions.numbers import finite_or_null
from softrec.operators.medians import compute_exact_medians
from softrec.runtime import run_concurrently
from softrec.sources.schemas import PRODUCT_FIELDS

NUMERIC_COLUMNS = ("price", "rating", "popularity", "discount_pct")
UNKNOWN_CATEGORY = "unknown"


@dataclass(frozen=True)
class FillValues:
    """Imputation values fitted on all raw products: each numeric column's median and the most frequent category."""

    medians: Mapping[str, float | None]
    category: str

    @classmethod
    def fit(cls, products: DataFrame) -> FillValues:
        """Compute the fill values from raw products."""
        medians, category = run_concurrently(
            products.sparkSession,
            lambda: compute_exact_medians(products, NUMERIC_COLUMNS),
            lambda: _most_frequent_category(products),
        )
        return cls(medians, category)

    def filled(self) -> dict[str, Column]:
        """Return an imputation expression for each column that has a fill value."""
        empty_cols = [name for name, median in self.medians.items() if median is None]
        if empty_cols:
            raise ValueError(f"products has no finite value in {empty_cols}")
        numeric_cols = {
            name: F.coalesce(finite_or_null(name), F.lit(median))
            for name, median in self.medians.items()
        }
        return {
            **numeric_cols,
            "category": F.coalesce("category", F.lit(self.category)),
        }

    def clean(self, products: DataFrame) -> DataFrame:
        """Impute missing values in training or new products, then keep those with a positive price."""
        return products.withColumns(self.filled()).filter(F.col("price") > 0)


def clean(products: DataFrame) -> DataFrame:
    """Fit fill values on the products and return the cleaned catalogue."""
    return FillValues.fit(products).clean(products)


def build_imputation_report(products: DataFrame) -> DataFrame:
    """Report the fill value and missing value count for each imputed column."""
    fill_values = FillValues.fit(products)
    rows = [
        {
            "column_name": F.lit(name),
            "fill_number": F.lit(fill_values.medians.get(name)).cast("double"),
            "fill_text": F.lit(
                fill_values.category if name == "category" else None
            ).cast("string"),
            "n_missing": F.count_if(_is_missing(name)),
        }
        for name in (*NUMERIC_COLUMNS, "category")
    ]
    return aggregate_rows(products, rows)


def build_missing_value_report(products: DataFrame) -> DataFrame:
    """Report missing value and row counts for each product column, before and after cleaning."""
    imputed = FillValues.fit(products).filled()
    has_positive_price = imputed["price"] > 0
    rows = [
        {
            "column_name": F.lit(name),
            "missing_before": F.count_if(_is_missing(name)),
            "missing_after": F.count_if(
                has_positive_price & imputed.get(name, F.col(name)).isNull()
            ),
            "rows_before": F.count("*"),
            "rows_after": F.count_if(has_positive_price),
        }
        for name in PRODUCT_FIELDS
    ]
    return aggregate_rows(products, rows)


def _is_missing(name: str) -> Column:
    return (finite_or_null(name) if name in NUMERIC_COLUMNS else F.col(name)).isNull()


def _most_frequent_category(products: DataFrame) -> str:
    counts = products.filter(F.col("category").isNotNull()).groupBy("category").count()
    top_row = counts.orderBy(F.desc("count"), "category").first()
    return top_row.category if top_row else UNKNOWN_CATEGORY
