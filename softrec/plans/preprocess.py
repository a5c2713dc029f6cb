"""Preprocessing job: validate the three raw inputs, fit an encoder and build feature vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from softrec.config import DEFAULTS, FeatureConfig
from softrec.operators.audits import validate_product_key
from softrec.operators.encoding import Encoder
from softrec.operators.features import ProductPreprocessor
from softrec.operators.mixture.points import Points
from softrec.plans.artifacts import Artifacts
from softrec.runtime import run_concurrently
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import write_table


@dataclass(frozen=True)
class EncodedProducts:
    """Preprocessed products with their ``features`` vectors, the fitted encoder and the product count."""

    products: DataFrame
    encoder: Encoder
    count: int

    @classmethod
    def fit(
        cls, products: DataFrame, config: FeatureConfig = DEFAULTS.features
    ) -> EncodedProducts:
        """Clean raw products and engineer features, then fit and apply an encoder."""
        preprocessor = ProductPreprocessor.fit(products, config)
        engineered = preprocessor.apply(products)
        encoder = Encoder.fit(
            engineered, config.numeric_features, config.categorical_features
        )
        return cls(encoder.encode(engineered), encoder, preprocessor.n_products)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> EncodedProducts:
        """Load the products and encoder written by ``preprocess_products``."""
        products, slots = (
            spark.read.parquet(Artifacts(spark, folder).path(name))
            for name in ("products", "encoder")
        )
        return cls(products, Encoder.from_table(slots), products.count())

    def points(self) -> Points:
        """Return the feature vectors as ``Points`` for model fitting."""
        return Points(self.products, "product_id", self.count)


def preprocess_products(
    inputs: Inputs, output: str, config: FeatureConfig = DEFAULTS.features
) -> EncodedProducts:
    """Validate products, users and invoices, then write the encoded products and the encoder."""
    products, _ = run_concurrently(
        inputs.spark,
        lambda: inputs.read("products"),
        lambda: inputs.validate("users", "invoices"),
    )
    _, encoded = run_concurrently(
        inputs.spark,
        lambda: validate_product_key(products),
        lambda: EncodedProducts.fit(products, config),
    )
    saved_tables = Artifacts(inputs.spark, output).save(
        encoded.encoder, features=config, products=encoded.products
    )
    return replace(encoded, products=saved_tables["products"])


def preprocess(
    inputs: Inputs, output: str, config: FeatureConfig = DEFAULTS.features
) -> EncodedProducts:
    """Run ``preprocess_products`` and write unchanged copies of ``users`` and ``invoices`` for downstream stages."""
    encoded = preprocess_products(inputs, output, config)
    run_concurrently(
        inputs.spark,
        lambda: write_table(inputs.read("users"), f"{output}/users"),
        lambda: write_table(inputs.read("invoices"), f"{output}/invoices"),
    )
    return encoded
