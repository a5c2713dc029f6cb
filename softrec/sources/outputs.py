"""Versioned output tables. Each is a folder of numbered, immutable versions that are never deleted.

A version is committed once Spark writes its ``_SUCCESS`` marker. A rerun therefore replaces a table atomically,
and a job that fails mid-write leaves it unchanged.

For most tables, the latest version is a full snapshot. Append and upsert tables record their kind in
``_kind.json``, which ``read_table`` uses to decide how to read them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from softrec.sources import files

# RFC 4180, without whitespace trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

REPLACE = "replace"
APPEND = "append"
KEYED = "keyed"


class VersionedTable:
    """A single-writer table stored as version folders ``v000000``, ``v000001``, ... under one path.

    The writer specifies the table's ``kind`` and any ``options`` that readers need. For append tables, the
    ``part`` option names the only subfolder of each version that is exposed to other jobs.
    """

    def __init__(
        self, spark: SparkSession, path: str, kind: str = REPLACE, **options: Any
    ) -> None:
        self.spark = spark
        self.path = path
        self._kind = {"kind": kind, **options}

    def recorded_kind(self) -> dict[str, Any]:
        """Return the ``kind`` and options recorded by the table's writer."""
        metadata_path = f"{self.path}/_kind.json"
        return (
            files.read_json(self.spark, metadata_path)
            if files.exists(self.spark, metadata_path)
            else {"kind": REPLACE}
        )

    def versions(self) -> dict[int, str]:
        """Map each committed version to its folder, oldest first."""
        markers = files.glob_paths(self.spark, f"{self.path}/v[0-9]*/_SUCCESS")
        matches = filter(
            None,
            (
                re.fullmatch(r"(.*/v(\d{6,})(-retry\d+)?)/_SUCCESS", marker)
                for marker in markers
            ),
        )
        return dict(sorted((int(match[2]), match[1]) for match in matches))

    def next_version(self) -> int:
        """Return the version number after the latest committed one."""
        return max(self.versions(), default=-1) + 1

    def publish(self, writer: DataFrameWriter, version: int | None = None) -> str:
        """Write a version (the next by default) without overwriting failed attempts, and return its folder."""
        if self._kind["kind"] != REPLACE and self.recorded_kind()["kind"] == REPLACE:
            files.publish_json(self.spark, f"{self.path}/_kind.json", self._kind)
        version_dir = (
            f"{self.path}/v{self.next_version() if version is None else version:06d}"
        )
        if n_failed_attempts := len(files.glob_paths(self.spark, f"{version_dir}*")):
            version_dir += f"-retry{n_failed_attempts}"
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version_dir
        )
        return version_dir

    def write_batch(self, df: DataFrame, version: int) -> None:
        """Write a micro-batch as Parquet idempotently. Replaying a committed version leaves it unchanged."""
        if version in self.versions():
            # A stateful stream commits its state only if the micro-batch is consumed.
            df.write.format("noop").mode("append").save()
        else:
            self.publish(df.write.format("parquet"), version)

    def read(
        self,
        versions: Sequence[int] | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the union of the given Parquet versions, defaulting to all committed versions."""
        version_dirs = [
            path
            for version, path in self.versions().items()
            if versions is None or version in versions
        ]
        if not version_dirs:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return self.spark.read.load(
            version_dirs, "parquet", schema, recursiveFileLookup=True
        )


class KeyedTable:
    """A merge-on-read table with one row per key that supports upserts and deletes.

    Each version stores only changed rows, so the cost of an upsert is proportional to the change. Every
    ``compact_every``-th version is compacted into a full snapshot, and readers start from the latest snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        compact_every: int = 32,
    ) -> None:
        self.log = VersionedTable(
            spark, path, KEYED, key=list(key), compact_every=compact_every
        )
        self._key = list(key)
        self._compact_every = compact_every

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert rows by key. Rows with ``removed`` set to true are tombstones that delete their key."""
        if "removed" not in df.columns:
            df = df.withColumn("removed", F.lit(False))
        df = df.withColumn("version", F.lit(version))
        if version > 0 and version % self._compact_every == 0:
            df = self._newest(
                self.log.read(self._live_versions(version)).unionByName(df)
            )
        self.log.write_batch(df, version)

    def read(
        self,
        before: int | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the table, optionally as it was before a version. ``key_filter`` prunes keys ahead of any shuffle."""
        versions = self._live_versions(before)
        history_df = self.log.read(versions)
        if key_filter is not None:
            history_df = key_filter(history_df)
        current_df = (
            self._newest(history_df)
            if len(versions) > 1
            else history_df.filter(~F.col("removed"))
        )
        return current_df.drop("version", "removed")

    def _live_versions(self, before: int | None) -> list[int]:
        versions = [
            version
            for version in self.log.versions()
            if before is None or version < before
        ]
        snapshot_version = max(
            (version for version in versions if version % self._compact_every == 0),
            default=0,
        )
        return [version for version in versions if version >= snapshot_version]

    def _newest(self, history_df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self._key).orderBy(F.desc("version"))
        )
        return (
            history_df.withColumn("age", row_number)
            .filter((F.col("age") == 1) & ~F.col("removed"))
            .drop("age")
        )


def write_table(df: DataFrame, path: str, *partition_cols: str) -> DataFrame:
    """Replace a Parquet table with a new version partitioned by ``partition_cols``, and read it back."""
    version_dir = VersionedTable(df.sparkSession, path).publish(
        df.write.format("parquet").partitionBy(*partition_cols)
    )
    return df.sparkSession.read.schema(df.schema).parquet(version_dir)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current rows of a replace, append or keyed Parquet table."""
    table = VersionedTable(spark, path)
    options = table.recorded_kind()
    kind = options.pop("kind")
    if kind == KEYED:
        return KeyedTable(spark, path, **options).read()
    if kind == REPLACE:
        return table.read([table.next_version() - 1])
    df = table.read()
    return (
        df.filter(F.col("_metadata.file_path").contains(f"/{options['part']}/"))
        if "part" in options
        else df
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Replace a table of CSV files with headers, and read it back with string values preserved exactly."""
    options = {**CSV_DIALECT, "lineSep": "\n"}
    version_dir = VersionedTable(df.sparkSession, path).publish(
        df.write.format("csv").options(**options)
    )
    # Use a null marker that never occurs, so unquoted empty fields read as null and quoted ones as empty strings.
    return df.sparkSession.read.csv(
        version_dir, df.schema, multiLine=True, nullValue="\0", **options
    )


def write_lines(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Replace a table of text files, such as JSON Lines, with the values of a single-column DataFrame."""
    options = {"compression": compression} if compression else {}
    VersionedTable(df.sparkSession, path).publish(
        df.toDF("value").write.format("text").options(**options)
    )


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the latest version of a JSON Lines table written by ``write_lines``."""
    *_, version_dir = VersionedTable(spark, path).versions().values()
    return spark.read.json(version_dir, schema)
