"""Ingestion jobs for uploaded CSV files and catalogue changes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.operators.changes import apply_changes, get_latest_changes
from softrec.operators.uploads import DATASETS, check_headers, parse_records
from softrec.runtime import run_concurrently, store
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import APPEND, VersionedTable, read_table, write_table
from softrec.sources.schemas import SCHEMAS

_RECORD_ORDER = ("uploaded_at", "file_id", "record_no")


def screen_uploads(inputs: Inputs, output: str) -> DataFrame:
    """Validate the header of each new file and return the results for all files processed so far.

    A run appends one version to ``<output>/screened``, partitioned into ``status=accepted`` and ``status=refused``.
    """
    table = VersionedTable(inputs.spark, f"{output}/screened", APPEND)
    status = F.when(F.col("accepted"), "accepted").otherwise("refused")
    return _append_new_files(
        table,
        inputs.read("upload_files"),
        lambda df: check_headers(df, inputs.config),
        status,
    )


def load_uploads(inputs: Inputs, dataset: str, output: str) -> DataFrame:
    """Incrementally load a dataset's new files and return all records ingested so far.

    A run appends one version to ``<output>/<dataset>``, partitioned into ``status=loaded`` and ``status=quarantined``.
    Both partitions are committed atomically, so no file is loaded twice or partially. Jobs that use the table as
    input see the valid records from all runs.
    """
    table = VersionedTable(
        inputs.spark, f"{output}/{dataset}", APPEND, part="status=loaded"
    )
    uploads = inputs.read("upload_files").filter(F.col("dataset") == dataset)
    status = F.when(F.col("error").isNull(), "loaded").otherwise("quarantined")
    return _append_new_files(
        table, uploads, lambda df: parse_records(df, dataset, inputs.config), status
    )


def load_all_uploads(inputs: Inputs, output: str) -> None:
    """Validate and load the new files for every dataset."""
    inputs = inputs.with_tables(upload_files=inputs.read("upload_files"))
    load_tasks = [
        partial(load_uploads, inputs, dataset, output) for dataset in DATASETS
    ]
    run_concurrently(inputs.spark, partial(screen_uploads, inputs, output), *load_tasks)


def with_uploads(inputs: Inputs, folder: str) -> Inputs:
    """Return the inputs merged with the valid records loaded into ``folder``.

    Users and invoices are appended. Products are upserted: the latest record for each product supplies the entire
    row, which is flagged as ``uploaded``.
    """

    def read_base_and_uploads(dataset: str) -> tuple[DataFrame, DataFrame]:
        base = inputs.read(dataset).select(*SCHEMAS[dataset].types)
        path = f"{folder}/{dataset}"
        if not VersionedTable(inputs.spark, path).versions():
            return base, base.limit(0).withColumns(
                dict.fromkeys(_RECORD_ORDER, F.lit(0))
            )
        return base, Inputs(inputs.spark, **{dataset: path}).read(dataset)

    def append_uploads(dataset: str) -> DataFrame:
        base, uploaded = read_base_and_uploads(dataset)
        return base.union(uploaded.select(base.columns))

    base_products, uploaded_products = read_base_and_uploads("products")
    latest_record = F.max_by(F.struct(*base_products.columns), F.struct(*_RECORD_ORDER))
    latest = uploaded_products.groupBy("product_id").agg(latest_record.alias("row"))
    unchanged = base_products.join(latest, "product_id", "left_anti").withColumn(
        "uploaded", F.lit(False)
    )
    products = unchanged.unionByName(
        latest.select("row.*", F.lit(True).alias("uploaded"))
    )
    return inputs.with_tables(
        products=store(products),
        users=append_uploads("users"),
        invoices=append_uploads("invoices"),
    )


def merge_changes(inputs: Inputs, output: str) -> DataFrame:
    """Apply all changes seen so far to the product export and write the result to ``<output>/products``.

    ``applied_changes`` stores the latest change per product, including deletes, so changes can span multiple runs,
    be replayed or arrive out of order. Readers see the previous table version until the new one is complete.
    """
    products, changes = inputs.read_all("products", "product_changes")
    applied_changes_path = f"{output}/applied_changes"
    if VersionedTable(inputs.spark, applied_changes_path).versions():
        changes = changes.unionByName(read_table(inputs.spark, applied_changes_path))
    latest_changes = write_table(get_latest_changes(changes), applied_changes_path)
    return write_table(apply_changes(products, latest_changes), f"{output}/products")


def _append_new_files(
    table: VersionedTable,
    uploads: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    status: Column,
) -> DataFrame:
    """Transform the files not yet in the table, append any resulting rows and return the full table."""
    if table.versions():
        uploads = uploads.join(
            table.read(schema="file_id bigint").distinct(), "file_id", "left_anti"
        )
    new_rows = transform(uploads)
    if not new_rows.isEmpty():
        table.publish(
            new_rows.withColumn("status", status)
            .write.format("parquet")
            .partitionBy("status")
        )
    return table.read(schema=new_rows.schema) if table.versions() else new_rows.limit(0)
