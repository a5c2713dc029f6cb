"""Validate and parse uploaded CSV files, stored as text with one file per row, entirely in the JVM.

Spark's CSV reader cannot be used because it applies one schema to all files, while each upload has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from softrec.config import DEFAULTS, InputConfig
from softrec.functions.columns import nested_literal, alias_columns
from softrec.functions.dates import strict_date, strict_timestamp
from softrec.sources.schemas import (
    INVOICE_FIELDS,
    NULL_MARKERS,
    PRODUCT_FIELDS,
    USER_FIELDS,
)

# Each dataset's target schema and its non-nullable key column, if any.
DATASETS = {
    "products": ({**PRODUCT_FIELDS, "created_at": "timestamp"}, "product_id"),
    "users": (USER_FIELDS, "user_id"),
    "invoices": ({**INVOICE_FIELDS, "purchase_date": "date"}, None),
}

# RFC 4180. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_DECIMAL = r"\A *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def check_headers(
    uploads: DataFrame, config: InputConfig = DEFAULTS.inputs
) -> DataFrame:
    """Check each file for required columns, returning the result, missing columns, and column and record counts."""
    return _split_records(uploads, config).select(
        "file_id",
        "dataset",
        (F.size("missing_columns") == 0).alias("accepted"),
        "missing_columns",
        F.size("header").alias("n_columns"),
        F.greatest(F.size("records") - 1, F.lit(0)).cast("bigint").alias("n_records"),
    )


def parse_records(
    uploads: DataFrame, dataset: str, config: InputConfig = DEFAULTS.inputs
) -> DataFrame:
    """Parse a dataset's accepted files into one typed row per record, with a 1-based ``record_no``.

    Invalid records have ``error`` set to ``extra_fields``, ``missing_key`` or ``bad_number``, nulls in the typed
    columns, and their raw values in ``fields``. Unparseable dates become null and are not flagged as errors.
    """
    column_types, key = DATASETS[dataset]
    metadata_columns = ("file_id", "uploaded_at")
    header_indices = F.array(
        *(F.array_position("header", name).cast("int") - 1 for name in column_types)
    )
    records = (
        _split_records(uploads.filter(F.col("dataset") == dataset), config)
        .filter(F.size("missing_columns") == 0)
        .select(
            *metadata_columns,
            F.size("header").alias("n_columns"),
            header_indices.alias("places"),
            "records",
        )
        .select(
            *metadata_columns,
            "n_columns",
            "places",
            F.posexplode_outer("records").alias("record_no", "record"),
        )
        .filter(F.col("record_no") > 0)
        .withColumn("fields", _fields(F.col("record")))
    )
    raw_values = {
        name: F.get("fields", F.col("places")[index])
        for index, name in enumerate(column_types)
    }
    normalized = records.withColumns(
        {
            name: F.when(~text.isin(*NULL_MARKERS), text)
            for name, text in raw_values.items()
        }
    )

    parsed_values = {
        name: _TYPE_PARSERS[data_type](F.col(name))
        for name, data_type in column_types.items()
    }
    error = F.when(F.size("fields") > F.col("n_columns"), "extra_fields")
    if key:
        error = error.when(F.col(key).isNull(), "missing_key")
    for name in (
        name for name, data_type in column_types.items() if data_type == "double"
    ):
        error = error.when(
            F.col(name).isNotNull() & parsed_values[name].isNull(), "bad_number"
        )
    is_valid = F.col("error").isNull()
    return normalized.withColumn("error", error).select(
        *metadata_columns,
        "record_no",
        *alias_columns(
            {name: F.when(is_valid, value) for name, value in parsed_values.items()}
        ),
        "error",
        F.when(~is_valid, F.col("fields")).alias("fields"),
    )


def find_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return product IDs with multiple valid records, along with record, file and distinct version counts."""
    version = F.struct(*(name for name in PRODUCT_FIELDS if name != "product_id"))
    version_counts = records.groupBy(
        "product_id", "file_id", version.alias("version")
    ).agg(F.count_if(F.col("error").isNull()).alias("n_good"))
    key_counts = (
        version_counts.filter(F.col("n_good") > 0)
        .groupBy("product_id")
        .agg(
            F.sum("n_good").alias("n_records"),
            F.count_distinct("file_id").alias("n_files"),
            F.count_distinct("version").alias("n_versions"),
            F.min("file_id").alias("first_file_id"),
        )
    )
    return key_counts.filter(F.col("n_records") > 1)


def _split_records(uploads: DataFrame, config: InputConfig) -> DataFrame:
    """Add ``header``, ``missing_columns`` and ``records`` for each file. The first record is the header row."""
    content = F.col("content")
    text = F.when(content.startswith("\ufeff"), F.substr(content, F.lit(2))).otherwise(
        content
    )
    first_record = F.col("first_record")
    required = nested_literal(
        {name: config.required(name) for name in DATASETS}, "map<string, array<string>>"
    )
    return (
        uploads.withColumn("first_record", F.regexp_extract(text, _RECORD, 0))
        .withColumn(
            "header",
            F.when(first_record != "", _fields(first_record)).otherwise(F.array()),
        )
        .withColumn(
            "missing_columns", F.array_except(required[F.col("dataset")], "header")
        )
        .withColumn("records", F.regexp_extract_all(text, F.lit(_RECORD), 0))
    )


def _fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain comma split if it contains no quotes."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"') & field.endswith('"'), unescaped).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _parse_decimal(text: Column) -> Column:
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


_TYPE_PARSERS = {
    "string": lambda text: text,
    "double": _parse_decimal,
    "date": strict_date,
    "timestamp": strict_timestamp,
}
