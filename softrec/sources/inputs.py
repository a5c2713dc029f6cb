"""Read input tables from Parquet or CSV and validate them against their declared schemas."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, InputConfig
from softrec.runtime import run_concurrently, local_table, store
from softrec.sources import files
from softrec.sources.outputs import CSV_DIALECT, REPLACE, VersionedTable, read_table
from softrec.sources.schemas import NULL_MARKERS, SCHEMAS, Schema

# Allow line breaks in quoted fields, and fail if headers differ between files.
_CSV_OPTIONS = {**CSV_DIALECT, "multiLine": True, "enforceSchema": False}
# Matches a line with no unterminated quoted field.
_COMPLETE_RECORD_PATTERN = r'\A\uFEFF?(?:(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)(?:,|\z))*+\z'
_BYTES_PER_TRIGGER = 16 * 2**30
# By default a stream ignores files over a week older than the newest, which often skips moved or backfilled files.
_UNLIMITED_FILE_AGE = "3650000d"


class Inputs:
    """Reader for a job's input tables.

    Each table is read from the path passed under its name, falling back to ``<folder>/<name>.parquet`` or
    ``<folder>/<name>.csv``. A path may be a single file, a folder of files, or another job's output table.
    CSV is parsed once and staged in the shared folder.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        config: InputConfig = DEFAULTS.inputs,
        **paths: str | None,
    ) -> None:
        unknown_tables = sorted(set(paths) - set(SCHEMAS))
        if unknown_tables:
            raise ValueError(f"unknown input tables: {unknown_tables}")
        self.spark = spark
        self.config = config
        self._folder = folder
        self._paths = {name: path for name, path in paths.items() if path}
        self._tables: dict[str, DataFrame] = {}
        self._given: set[str] = set()

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy with the named tables overridden by the given DataFrames."""
        inputs = copy(self)
        inputs._tables, inputs._given = {**self._tables, **tables}, {
            *self._given,
            *tables,
        }
        return inputs

    def path(self, name: str) -> str:
        """Resolve the path to a table's current data, raising ``FileNotFoundError`` if the table is missing."""
        for path in self._candidates(name):
            if files.exists(self.spark, path):
                versions = VersionedTable(self.spark, path).versions()
                return (
                    versions[max(versions)]
                    if versions and not self._spans_versions(path)
                    else path
                )
        raise FileNotFoundError(
            f"input {name} not found; looked at {self._candidates(name)}"
        )

    def fingerprint(self, name: str) -> str:
        """Return a table's fingerprint for change detection. DataFrame overrides always count as changed."""
        return (
            uuid.uuid4().hex
            if name in self._given
            else files.fingerprint(self.spark, self.path(name))
        )

    def validate(self, *names: str) -> None:
        """Check that each table exists and has its required columns. Only headers are read."""
        run_concurrently(
            self.spark,
            *(
                lambda name=name: self._conformed(self._open(name), name)
                for name in names
            ),
        )

    def read(self, name: str, *required_cols: str) -> DataFrame:
        """Read a table with its declared columns and types, followed by any extra columns.

        ``required_cols`` lists otherwise optional columns that the caller requires.
        """
        if name not in self._tables:
            df = self._scan(path := self.path(name))
            if self._is_csv(path):
                self._conformed(df, name, *required_cols)
                df = self._staged_csv(path)
            self._tables[name] = df
        return self._conformed(self._tables[name], name, *required_cols)

    def read_optional(self, name: str) -> DataFrame | None:
        """Read a table, or return None if it was not provided explicitly and is not in the input folder."""
        is_provided = name in self._paths or name in self._given
        should_read = is_provided or any(
            files.exists(self.spark, path) for path in self._candidates(name)
        )
        return self.read(name) if should_read else None

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read multiple tables concurrently up front, so that a job fails fast on invalid input."""
        return run_concurrently(
            self.spark, *(lambda name=name: self.read(name) for name in names)
        )

    def arrived(self, name: str) -> DataFrame:
        """Return a batch snapshot of a streaming input, which is empty if no files have arrived."""
        if not self._has_files(name):
            return local_table(self.spark, [], SCHEMAS[name].ddl)
        return self._conformed(self._scan(self.path(name)), name)

    def stream(self, name: str, files_per_trigger: int | None = None) -> DataFrame:
        """Read a table as a file stream with a bounded micro-batch size."""
        path = self.path(name)
        if self._spans_versions(path):
            raise ValueError(
                f"input {name} is a table of several versions; a stream needs a plain folder of files"
            )
        reader = self.spark.readStream.schema(self._stream_schema(name).ddl).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", files_per_trigger)
        else:
            reader = reader.option("maxBytesPerTrigger", _BYTES_PER_TRIGGER)
        # The file source requires a folder or glob, so convert a single file path to a glob matching only that file.
        source_path = (
            f"{path[:-1]}[{path[-1]}]" if files.is_file(self.spark, path) else path
        )
        if self._is_csv(path):
            return self._conformed(
                _replace_null_markers(reader.options(**_CSV_OPTIONS).csv(source_path)),
                name,
            )
        return self._conformed(reader.parquet(source_path), name)

    def _stream_schema(self, name: str) -> Schema:
        """Return the declared schema, or derive CSV column order and stored types from any existing files."""
        declared_schema = SCHEMAS[name]
        if not self._has_files(name):
            return declared_schema
        source_types = dict(self._open(name).dtypes)
        if self._is_csv(self.path(name)):
            return Schema(source_types)
        return Schema(
            {
                column: source_types[column]
                for column in declared_schema.types
                if column in source_types
            }
        )

    def _has_files(self, name: str) -> bool:
        path = self.path(name)
        return files.is_file(self.spark, path) or files.exists(
            self.spark, f"{path}/[!_.]*"
        )

    def _candidates(self, name: str) -> list[str]:
        if name in self._paths:
            return [self._paths[name].rstrip("/")]
        return [
            f"{self._folder}/{name}.{suffix}"
            for suffix in ("parquet", "csv")
            if self._folder
        ]

    def _is_csv(self, path: str) -> bool:
        if path.endswith(".parquet"):
            return False
        return ".csv" in path.rpartition("/")[2] or files.exists(
            self.spark, f"{path}/*.csv*"
        )

    def _spans_versions(self, path: str) -> bool:
        return VersionedTable(self.spark, path).recorded_kind()["kind"] != REPLACE

    def _open(self, name: str) -> DataFrame:
        return (
            self._tables[name] if name in self._tables else self._scan(self.path(name))
        )

    def _scan(self, path: str, **csv_options: bool) -> DataFrame:
        if self._is_csv(path):
            return _replace_null_markers(
                self.spark.read.options(**_CSV_OPTIONS | csv_options).csv(path)
            )
        return (
            read_table(self.spark, path)
            if self._spans_versions(path)
            else self.spark.read.parquet(path)
        )

    def _staged_csv(self, path: str) -> DataFrame:
        """Stage CSV as Parquet. ``multiLine`` makes files unsplittable, so use it only if a record may span lines."""
        line = F.col("value")
        partial_records = self.spark.read.text(path).filter(
            line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
        )
        return store(self._scan(path, multiLine=not partial_records.isEmpty()))

    def _conformed(self, df: DataFrame, name: str, *required_cols: str) -> DataFrame:
        target_types = SCHEMAS[name].types
        source_types = dict(df.dtypes)
        missing_cols = sorted(
            {*self.config.required(name), *required_cols} - set(source_types)
        )
        if missing_cols:
            raise ValueError(f"input {name} lacks required columns: {missing_cols}")
        declared_cols = [
            _cast_column(name, col, source_types.get(col), dtype)
            for col, dtype in target_types.items()
        ]
        return df.select(
            *declared_cols,
            *(f"`{col}`" for col in source_types if col not in target_types),
        )


def _replace_null_markers(df: DataFrame) -> DataFrame:
    return df.replace(list(NULL_MARKERS), None)


def _cast_column(
    table_name: str, column: str, source_type: str | None, target_type: str
) -> Column | str:
    """Cast a column to its declared type, except between bigint and double. Unparseable strings fail the job."""
    if source_type == target_type or {source_type, target_type} == {"bigint", "double"}:
        return column
    if source_type is None:
        return F.lit(None).cast(target_type).alias(column)
    value = F.col(column)
    if target_type == "string" and source_type.startswith("timestamp"):
        pattern = "yyyy-MM-dd" if column.endswith("_date") else "yyyy-MM-dd HH:mm:ss"
        utc_timestamp = F.timestamp_add(
            "SECOND", F.unix_seconds(value), F.lit("1970-01-01").cast("timestamp_ntz")
        )
        return F.date_format(
            utc_timestamp if source_type == "timestamp" else value, pattern
        ).alias(column)
    if source_type != "string":
        return value.cast(target_type).alias(column)
    cast_error = F.raise_error(
        F.concat(
            F.lit(f"input {table_name}: {column} is not a valid {target_type}: "), value
        )
    )
    normalized = (
        F.regexp_replace(value, r"\.0*$", "") if target_type.endswith("int") else value
    )
    return F.when(
        value.isNotNull(), F.coalesce(normalized.try_cast(target_type), cast_error)
    ).alias(column)
