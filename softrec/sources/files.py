"""Small-file I/O and path listing on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or folder."""
    file_system, hadoop_path = locate(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths that match a glob pattern."""
    file_system, hadoop_path = locate(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a file rather than a folder."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.isFile(hadoop_path)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document to a single file. NaN and infinity are not valid JSON, so they are written as null."""
    sanitized = json.loads(json.dumps(document), parse_constant=lambda _: None)
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(json.dumps(sanitized, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()


def publish_json(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    write_json(spark, temp_path, document)
    file_system, hadoop_path = locate(spark, temp_path)
    if not file_system.rename(hadoop_path, locate(spark, path)[1]):
        raise OSError(f"could not publish {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file containing a single JSON document."""
    file_system, hadoop_path = locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the file metadata under a path to detect added, removed or rewritten files without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    n_files, digest = files_df.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{n_files}:{digest}"


def locate(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
