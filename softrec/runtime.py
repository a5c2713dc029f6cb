"""Helpers for Spark sessions, shared storage, and moving small tables to and from the driver."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from softrec.functions.columns import alias_columns
from softrec.sources import files

# JSON allows duplicate keys, with the last value taking precedence. Spark's parser needs this setting to do the same.
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

_SESSION_SETTINGS = {
    "spark.app.name": "softrec",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Rows are small but compute-heavy, so the default of 1 MB would leave most cores idle on modest tables.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Recording the Python call site of every column expression costs more than most small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    ALLOW_DUPLICATE_JSON_KEYS: "true",
}


class _ConfOverrides(dict):
    """Mapping of each overridden (session, config key) to its original value and reference count."""

    def __init__(self) -> None:
        self.lock = threading.Lock()

    def __reduce__(self) -> tuple[type, tuple]:
        """Pickle as an empty instance: task closures may capture this, but sessions and locks are not serializable."""
        return type(self), ()


_conf_overrides = _ConfOverrides()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The library also works with externally created sessions."""
    conf = SparkConf().setAll([*_SESSION_SETTINGS.items(), *(settings or {}).items()])
    return SparkSession.builder.config(conf=conf).getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="softrec-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/softrec/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_observed(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed_df = materialize(df.observe(observation, *alias_columns(aggregates)))
    return checkpointed_df, observation.get


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count its rows in the same pass."""
    checkpointed_df, metrics = materialize_observed(df, rows=F.count("*"))
    return checkpointed_df, metrics["rows"]


def materialize_by_key(df: DataFrame, *key_cols: str) -> DataFrame:
    """Materialize a DataFrame partitioned and sorted by key, so that joins on that key neither shuffle nor sort it."""
    spark = df.sparkSession
    # Checkpointing an adaptive (AQE) plan loses its output partitioning and ordering.
    with switched(spark, "spark.sql.adaptive.enabled", on=False):
        return materialize(
            df.repartition(task_count(spark), *key_cols).sortWithinPartitions(*key_cols)
        )


def store(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Materialize a DataFrame as a temporary Parquet table in the shared folder, deleted on application exit.

    Unlike a checkpoint, the table is compact and supports column pruning. Upstream shuffle files are no longer
    needed after the write, so they are cleaned up immediately. The output is partitioned by ``partition_cols``.
    """
    spark = df.sparkSession
    table_dir = new_folder(spark, "table")
    with switched(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"):
        df.write.partitionBy(*partition_cols).parquet(table_dir)
    file_system, hadoop_path = files.locate(spark, table_dir)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(df.schema).parquet(table_dir)


@contextmanager
def switched(spark: SparkSession, switch: str, on: bool = True) -> Iterator[None]:
    """Temporarily override a boolean session config. The last context to exit, in any thread, restores it."""
    with _conf_overrides.lock:
        original_value, ref_count = _conf_overrides.get((spark, switch)) or (
            spark.conf.get(switch),
            0,
        )
        _conf_overrides[spark, switch] = original_value, ref_count + 1
        spark.conf.set(switch, on)
    try:
        yield
    finally:
        with _conf_overrides.lock:
            original_value, ref_count = _conf_overrides.pop((spark, switch))
            if ref_count > 1:
                _conf_overrides[spark, switch] = original_value, ref_count - 1
            else:
                spark.conf.set(switch, original_value)


def task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-bound stage: the larger of default parallelism and shuffle partitions."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None) or 0
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small parameter table to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def local_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from dicts via Arrow, so reading it needs no Python worker. Extra keys are ignored."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
