"""Feature engineering on the cleaned product columns."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, FeatureConfig
from softrec.functions.numbers import EPSILON, finite_or_null
from softrec.operators.cleaning import FillValues
from softrec.runtime import run_concurrently

ENGINEERED_COLUMNS = (
    "value_score",
    "popularity_weighted_rating",
    "price_bucket",
    "normalized_price",
)

# Bucket label for prices outside all bins.
OUT_OF_RANGE_LABEL = "nan"


@dataclass(frozen=True)
class ProductPreprocessor:
    """Cleaning and feature engineering for raw products. Once fitted, it applies the same statistics to new data."""

    config: FeatureConfig
    fills: FillValues
    min_price: float
    max_price: float
    n_products: int

    @classmethod
    def fit(
        cls, products: DataFrame, config: FeatureConfig = DEFAULTS.features
    ) -> ProductPreprocessor:
        """Compute the fill values and price range concurrently, then extend the range to cover the imputed price."""
        price = finite_or_null("price")
        valid_price = F.when(price > 0, price)
        summary = products.agg(
            F.min(valid_price),
            F.max(valid_price),
            F.count(valid_price),
            F.count_if(price.isNull()),
        )
        fill_values, (*bounds, n_products, n_missing) = run_concurrently(
            products.sparkSession, lambda: FillValues.fit(products), summary.first
        )
        bounds = bounds if n_products else []
        if n_missing and (fill_values.medians["price"] or 0) > 0:
            bounds = [*bounds, fill_values.medians["price"]]
            n_products = n_products + n_missing
        return cls(
            config,
            fill_values,
            min(bounds, default=0.0),
            max(bounds, default=0.0),
            n_products,
        )

    def apply(self, products: DataFrame) -> DataFrame:
        """Clean raw products and add the engineered columns."""
        price, rating = F.col("price"), F.col("rating")
        return self.fills.clean(products).withColumns(
            {
                "value_score": rating / (price + EPSILON),
                "popularity_weighted_rating": rating
                * F.log1p(F.greatest("popularity", F.lit(0.0))),
                "price_bucket": price_bucket(price, self.config),
                "normalized_price": (price - self.min_price)
                / (self.max_price - self.min_price + EPSILON),
            }
        )


def engineer_features(
    products: DataFrame, config: FeatureConfig = DEFAULTS.features
) -> DataFrame:
    """Fit a preprocessor on raw products, then clean them and add the engineered columns."""
    return ProductPreprocessor.fit(products, config).apply(products)


def price_bucket(price: Column, config: FeatureConfig) -> Column:
    """Return the bin label for a price. Bins include their lower bound and exclude their upper bound."""
    bins = zip(pairwise(config.price_bins), config.price_labels, strict=True)
    labels = [
        F.when((price >= low) & (price < high), label) for (low, high), label in bins
    ]
    return F.coalesce(*labels, F.lit(OUT_OF_RANGE_LABEL))
