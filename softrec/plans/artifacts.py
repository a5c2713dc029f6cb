"""Save and load training artifacts. Parameters are stored as Parquet and JSON, never pickled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, FeatureConfig
from softrec.functions.vectors import array_to_columns
from softrec.operators.catalogue import Catalogue, ProductModel
from softrec.operators.encoding import Encoder
from softrec.operators.features import engineer_features
from softrec.operators.mixture.model import Mixture
from softrec.operators.mixture.selection import Selection
from softrec.runtime import collect_bounded, run_concurrently, local_table
from softrec.sources import files
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import VersionedTable
from softrec.sources.schemas import SCHEMAS

PRODUCTION_MODEL = "full_5"

_MAX_MODELS = 1000


@dataclass(frozen=True)
class SavedModels:
    """A shared encoder, with mixture models and their hyperparameter search run numbers keyed by model name."""

    encoder: Encoder
    mixtures: Mapping[str, Mixture]
    runs: Mapping[str, int]

    @classmethod
    def load(cls, inputs: Inputs, names: Sequence[str] | None = None) -> SavedModels:
        """Load ``saved_encoder`` and the named ``saved_models``, or all of them by default.

        Raises if a model is missing or its feature dimension does not match the encoder's.
        """

        def read_model_rows() -> list:
            table = inputs.read("saved_models")
            selected = (
                table
                if names is None
                else table.filter(F.col("model_name").isin(*names))
            )
            return sorted(
                collect_bounded(selected, _MAX_MODELS, "saved models"),
                key=lambda row: row.run,
            )

        encoder, rows = run_concurrently(
            inputs.spark,
            lambda: Encoder.from_table(inputs.read("saved_encoder")),
            read_model_rows,
        )
        saved = cls(
            encoder,
            {row.model_name: Mixture.from_row(row) for row in rows},
            {row.model_name: row.run for row in rows},
        )
        missing = [name for name in names or () if name not in saved.mixtures]
        if missing or not rows:
            raise LookupError(
                f"saved model not found: {missing or 'the table is empty'}"
            )
        for name in saved.mixtures:
            saved.model(name)
        return saved

    def model(
        self, name: str, features: FeatureConfig = DEFAULTS.features
    ) -> ProductModel:
        """Build a ``ProductModel`` from the named mixture and the shared encoder."""
        return ProductModel(name, self.encoder, self.mixtures[name], features)


@dataclass(frozen=True)
class Clustering:
    """A model and its clustered products, used as input to evaluation and recommendation."""

    model: ProductModel
    products: DataFrame

    @classmethod
    def from_saved(
        cls,
        inputs: Inputs,
        name: str = PRODUCTION_MODEL,
        features: FeatureConfig = DEFAULTS.features,
    ) -> Clustering:
        """Cluster the current raw products with the saved encoder and a saved model."""
        model, engineered = run_concurrently(
            inputs.spark,
            lambda: SavedModels.load(inputs, [name]).model(name, features),
            lambda: engineer_features(inputs.read("products"), features),
        )
        return cls(model, model.assign(engineered))

    def catalogue(self, keep: Sequence[str] = ()) -> Catalogue:
        """Materialize the products for scoring, retaining any extra columns listed in ``keep``."""
        extra_columns = [name for name in keep if name in self.products.columns]
        return Catalogue.of(
            self.products, self.model.mixture.n_components, extra_columns
        )


class Artifacts:
    """A folder with the tables ``encoder``, ``model`` and ``clustered_products``, and ``training_params.json``.

    Each save ends by publishing a new manifest, which names the versions that belong together. A save that stops
    at any point before that leaves the previous model in force.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def save(
        self,
        encoder: Encoder,
        mixtures: Mapping[str, Mixture] | None = None,
        features: FeatureConfig = DEFAULTS.features,
        **tables: DataFrame,
    ) -> dict[str, DataFrame]:
        """Save an encoder with optional mixtures and extra tables, and return all tables read back from storage."""
        tables["encoder"] = encoder.to_table(self.spark).coalesce(1)
        if mixtures:
            rows = [
                {"model_name": name, "run": run, **mixtures[name].to_row()}
                for run, name in enumerate(mixtures, 1)
            ]
            tables["model"] = local_table(
                self.spark, rows, SCHEMAS["saved_models"].ddl
            ).coalesce(1)

        def publish(name: str) -> str:
            return VersionedTable(self.spark, f"{self.folder}/{name}").publish(
                tables[name].write.format("parquet")
            )

        paths = dict(
            zip(
                tables,
                run_concurrently(
                    self.spark, *(partial(publish, name) for name in tables)
                ),
                strict=True,
            )
        )
        relative_paths = {
            name: path.removeprefix(f"{self.folder}/") for name, path in paths.items()
        }
        version = self._manifest().get("number", -1) + 1
        manifest = {
            "number": version,
            "tables": relative_paths,
            "features": asdict(features),
        }
        files.publish_json(
            self.spark, f"{self.folder}/manifest.v{version:06d}.json", manifest
        )
        return {
            name: self.spark.read.schema(tables[name].schema).parquet(path)
            for name, path in paths.items()
        }

    def save_clustering(self, clustering: Clustering) -> DataFrame:
        """Save the model and the products with one probability column per cluster, and return the saved products."""
        model = clustering.model
        prob_columns = _probability_columns(clustering.model)
        probabilities = dict(
            zip(prob_columns, array_to_columns("probs", len(prob_columns)), strict=True)
        )
        wide = clustering.products.withColumns(probabilities).drop(
            "features", "probs", "cluster_prob", "log_density"
        )
        saved_tables = self.save(
            model.encoder,
            {model.name: model.mixture},
            model.features,
            clustered_products=wide,
        )
        return saved_tables["clustered_products"]

    def save_selection(self, selection: Selection) -> None:
        """Save the best parameters and all results of a hyperparameter search."""
        files.write_json(
            self.spark, f"{self.folder}/training_params.json", selection.to_document()
        )

    def path(self, table: str) -> str:
        """Return the path of a saved table, or raise ``FileNotFoundError`` with its name if it is missing."""
        relative_path = self._manifest().get("tables", {}).get(table)
        if relative_path is None or not files.exists(
            self.spark, f"{self.folder}/{relative_path}"
        ):
            raise FileNotFoundError(f"artifact {table} not found in {self.folder}")
        return f"{self.folder}/{relative_path}"

    def load_model(self) -> ProductModel:
        """Load the saved mixture with its encoder and feature config."""
        inputs = Inputs(
            self.spark,
            saved_encoder=self.path("encoder"),
            saved_models=self.path("model"),
        )
        saved = SavedModels.load(inputs)
        return saved.model(
            next(iter(saved.mixtures)), FeatureConfig(**self._manifest()["features"])
        )

    def load_clustering(self) -> Clustering:
        """Load the saved model and clustered products without refitting or reading raw products."""
        model = self.load_model()
        prob_columns = _probability_columns(model)
        wide = self.spark.read.parquet(self.path("clustered_products"))
        return Clustering(
            model, wide.withColumn("probs", F.array(*prob_columns)).drop(*prob_columns)
        )

    def _manifest(self) -> dict[str, Any]:
        manifest_paths = files.glob_paths(self.spark, f"{self.folder}/manifest*.json")
        return (
            files.read_json(self.spark, max(manifest_paths)) if manifest_paths else {}
        )


def _probability_columns(model: ProductModel) -> list[str]:
    return [f"cluster_{cluster}_prob" for cluster in range(model.mixture.n_components)]
