"""Queries for validating and loading uploaded files, merging catalogue changes, and auditing invoices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from softrec.operators.audits import audit_invoices
from softrec.operators.uploads import parse_records, find_duplicate_keys
from softrec.plans.ingest import load_uploads, merge_changes, screen_uploads
from softrec.runtime import new_folder
from softrec.sources.inputs import Inputs


def validate_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded file for its required columns, and record rejected files with their missing columns."""
    return screen_uploads(Inputs(spark, data_dir), new_folder(spark, "uploads"))


def load_product_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded product files, and return both typed and quarantined records."""
    return _load_records(spark, data_dir, "products")


def load_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded user files, and return both typed and quarantined records."""
    return _load_records(spark, data_dir, "users")


def load_invoice_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded invoice files, and return both typed and quarantined records."""
    return _load_records(spark, data_dir, "invoices")


def repeated_product_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate product ids in the uploaded files. A version count of one means exact duplicates."""
    return find_duplicate_keys(
        parse_records(Inputs(spark, data_dir).read("upload_files"), "products")
    )


def merge_catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each product's latest change into the raw products, and return the stored result."""
    return merge_changes(Inputs(spark, data_dir), new_folder(spark, "merge"))


def invoice_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit referential integrity: report invoice references to missing, unknown or dropped users and products."""
    return audit_invoices(
        *Inputs(spark, data_dir).read_all("invoices", "users", "products")
    )


def _load_records(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    return load_uploads(
        Inputs(spark, data_dir), dataset, new_folder(spark, "uploads")
    ).drop("uploaded_at", "fields")
