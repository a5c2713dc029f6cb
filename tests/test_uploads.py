"""Test upload parsing against Python's CSV reader. The malformed files are synthetic test data."""

import csv
import io
import math
import re
from collections import defaultdict
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from softrec.operators.uploads import DATASETS
from softrec.plans.ingest import load_uploads, screen_uploads
from softrec.queries import ingestion
from softrec.sources.inputs import Inputs
from softrec.sources.schemas import NULL_MARKERS, SCHEMAS
from tests import shop
from tests.comparison import assert_same_rows

PRODUCT_HEADER = "product_id,category,price,rating,popularity,discount_pct"
UPLOAD_CASES = [
    ("products", ""),
    ("products", "\ufeff\r\n\n"),
    ("products", PRODUCT_HEADER),
    ("products", " product_id,Category,price\nx,y,1\n"),
    (
        "products",
        f'\ufeff\n"price",{PRODUCT_HEADER},product_name\r\n 1.5e1 ,007,"a,""b""",junk,+.5,5.,-0,"x\r\n\r\ny"\r\n',
    ),
    (
        "products",
        f"{PRODUCT_HEADER}\n007,c,1,1,1,1,\nNULL,c,x\na,c,1e999\na,c,inf\na,c,1d\na,c, \na,c,1 000\na,c,0x1p3\n",
    ),
    (
        "products",
        f'{PRODUCT_HEADER},created_at\n007\n007,"NA",""\n \n""\nb,c,1,2,3,4,2023-02-30\nb,c,1.0,2,3,4,never',
    ),
    (
        "products",
        f'{PRODUCT_HEADER},product_name\nlong,c,1,1,1,1,"'
        + 'a ""quote"",\n' * 9000
        + '"\nnext,12" ruler,2\n',
    ),
    (
        "users",
        "segment,user_id,extra,preferred_category\nsmb,0042,x, Tools \nsmb,None,x,y\n,,,,\nsmb,u\n",
    ),
    (
        "invoices",
        "invoice_id,user_id,product_id,price,purchase_date\n,,,,\ni,u,p,ten,2025-01-01\ni,u,p,-1,2025-1-1\n",
    ),
]


@pytest.fixture(scope="module")
def uploads(shop_tables) -> pa.Table:
    rows = [
        {
            "file_id": 900_000 + index,
            "uploaded_at": shop.MARCH,
            "dataset": dataset,
            "file_name": "f",
            "content": text,
        }
        for index, (dataset, text) in enumerate(UPLOAD_CASES + UPLOAD_CASES[4:5])
    ]
    return pa.concat_tables(
        [
            shop_tables["upload_files"],
            shop.create_table_like(shop_tables["upload_files"], rows),
        ]
    )


@pytest.fixture(scope="module")
def folder(uploads, tmp_path_factory) -> str:
    return shop.write_tables(
        tmp_path_factory.mktemp("uploads"), {"upload_files": uploads}
    )


def parse_upload(upload: dict) -> tuple[list[str], list[str], list[list[str]]]:
    reader = csv.reader(
        io.StringIO(upload["content"].removeprefix("\ufeff"), newline="")
    )
    header, *records = [record for record in reader if record] or [[]]
    return (
        sorted(set(SCHEMAS[upload["dataset"]].required) - set(header)),
        header,
        records,
    )


def cast_value(text: str | None, data_type: str):
    try:
        if text is None or data_type == "string":
            return text
        if data_type == "double":
            return float(text) if math.isfinite(float(text)) else None
        if data_type == "date":
            return (
                datetime.fromisoformat(text).date()
                if re.fullmatch(r"\d{4}-\d\d-\d\d", text)
                else None
            )
        format_match = re.fullmatch(r"\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d)?", text)
        return (
            datetime.fromisoformat(text).replace(tzinfo=UTC) if format_match else None
        )
    except ValueError:
        return None


def build_expected_records(uploads: pa.Table, dataset: str) -> list[dict]:
    (types, key), rows = DATASETS[dataset], []
    for upload in uploads.to_pylist():
        missing_columns, header, records = parse_upload(upload)
        for record_no, record in enumerate(
            records if upload["dataset"] == dataset and not missing_columns else [], 1
        ):
            fields = dict(reversed(list(zip(header, record))))
            raw_values = {
                name: None if fields.get(name) in NULL_MARKERS else fields.get(name)
                for name in types
            }
            values = {
                name: cast_value(raw_values[name], data_type)
                for name, data_type in types.items()
            }
            error_flags = {
                "extra_fields": len(record) > len(header),
                "missing_key": key and raw_values[key] is None,
                "bad_number": any(
                    types[name] == "double"
                    and raw_values[name]
                    and values[name] is None
                    for name in types
                ),
            }
            error = next(
                (name for name, has_error in error_flags.items() if has_error), None
            )
            values = dict.fromkeys(types) if error else values
            rows.append(
                {
                    "file_id": upload["file_id"],
                    "record_no": record_no,
                    **values,
                    "error": error,
                }
            )
    return rows


def test_header_validation_matches_csv_reader(spark, uploads, folder):
    expected = [
        (
            upload["file_id"],
            upload["dataset"],
            not missing_columns,
            missing_columns,
            len(header),
            len(records),
        )
        for upload in uploads.to_pylist()
        for missing_columns, header, records in [parse_upload(upload)]
    ]
    assert sorted(ingestion.validate_upload_headers(spark, folder).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (ingestion.load_product_files, "products"),
        (ingestion.load_user_files, "users"),
        (ingestion.load_invoice_files, "invoices"),
    ],
)
def test_parsed_records_match_csv_reader(spark, uploads, folder, query, dataset):
    assert_same_rows(
        query(spark, folder).toArrow().to_pylist(),
        build_expected_records(uploads, dataset),
    )


def test_reports_duplicate_product_keys(spark, uploads, folder):
    records_by_key = defaultdict(list)
    for row in build_expected_records(uploads, "products"):
        if not row["error"]:
            records_by_key[row["product_id"]].append(
                (row["file_id"], tuple(row.values())[2:])
            )
    expected = [
        (key, len(file_ids), len(set(file_ids)), len(set(versions)), min(file_ids))
        for key, records in records_by_key.items()
        for file_ids, versions in [zip(*records)]
        if len(records) > 1
    ]
    assert sorted(ingestion.repeated_product_keys(spark, folder).collect()) == sorted(
        expected
    )


def test_rejected_files_are_written_to_separate_partition(spark, folder, tmp_path):
    screen_uploads(Inputs(spark, folder), str(tmp_path))
    rejected_rows = spark.read.parquet(
        str(tmp_path / "screened" / "v000000" / "status=refused")
    ).collect()
    assert rejected_rows and all(row.missing_columns for row in rejected_rows)


def test_incremental_load_skips_loaded_files_and_quarantines_invalid_records(
    spark, uploads, folder, tmp_path
):
    initial_dir = shop.write_tables(
        tmp_path / "early", {"upload_files": uploads.slice(0, 24)}
    )
    for source_dir in (initial_dir, folder, folder):
        loaded_df = load_uploads(Inputs(spark, source_dir), "products", str(tmp_path))
    assert_same_rows(
        loaded_df.drop("uploaded_at", "fields").toArrow().to_pylist(),
        build_expected_records(uploads, "products"),
    )
    quarantined_df = spark.read.parquet(
        str(tmp_path / "products" / "v000000" / "status=quarantined")
    )
    assert (["NULL", "c", "x"], "missing_key") in quarantined_df.select(
        "fields", "error"
    ).collect()
