import json
import math

import pytest
from pyspark.errors import SparkRuntimeException

from softrec.config import InputConfig
from softrec.runtime import local_table
from softrec.sources import files
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import (
    KeyedTable,
    VersionedTable,
    read_table,
    write_csv,
    write_table,
)
from softrec.sources.schemas import SCHEMAS

PRODUCT_HEADER = "rating,product_id,category,price,popularity,discount_pct,brand\n"


def test_csv_is_read_by_header_with_declared_types(spark, tmp_path):
    (tmp_path / "products.csv").write_text(
        "\ufeff" + PRODUCT_HEADER + 'NA,007,"a,""b""\nc ",1.5,3.0,null,acme\n'
    )
    assert Inputs(spark, str(tmp_path)).read("products").first().asDict() == {
        "product_id": "007",
        "product_name": None,
        "category": 'a,"b"\nc ',
        "price": 1.5,
        "rating": None,
        "popularity": 3.0,
        "discount_pct": None,
        "created_at": None,
        "brand": "acme",
    }


def test_invalid_numeric_value_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "products.csv").write_text(PRODUCT_HEADER + "4,p,c,cheap,1,1,b\n")
    with pytest.raises(
        SparkRuntimeException, match="price is not a valid double: cheap"
    ):
        Inputs(spark, str(tmp_path)).read("products").collect()


def test_errors_identify_missing_inputs_and_columns(spark, tmp_path):
    (tmp_path / "users.csv").write_text("user_id,Segment\n1,smb\n")
    inputs = Inputs(spark, str(tmp_path))
    with pytest.raises(
        ValueError,
        match=r"users lacks required columns: \['preferred_category', 'segment'\]",
    ):
        inputs.read("users")
    with pytest.raises(FileNotFoundError, match="invoices"):
        inputs.read("invoices")
    assert inputs.read_optional("custom_strategies") is None


def test_numeric_ids_and_typed_dates_are_cast_to_strings(spark, tmp_path):
    query = "SELECT 1 invoice_id, 2 user_id, 3 product_id, 4.5 price, timestamp'2025-01-02 03:04:05' purchase_date"
    spark.sql(query).write.parquet(str(tmp_path / "lines"))
    invoices = Inputs(spark, invoices=str(tmp_path / "lines")).read("invoices")
    assert invoices.first() == ("1", "2", "3", 4.5, "2025-01-02", None)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "007",
        "NA",
        ' a,"b" ',
        "x\r\ny\rz\n",
        "back\\slash\\",
        '\\"',
        "#é",
    ]
    df = local_table(
        spark,
        [{"text": text, "id": i} for i, text in enumerate(texts)],
        "text string, id int",
    )
    assert [
        row.text for row in write_csv(df, str(tmp_path / "csv")).orderBy("id").collect()
    ] == texts


def test_uncommitted_version_is_ignored_and_rerun_preserves_files(spark, tmp_path):
    write_table(spark.range(1), str(tmp_path))
    write_table(spark.range(5), str(tmp_path))
    (tmp_path / "v000001" / "_SUCCESS").unlink()
    assert read_table(spark, str(tmp_path)).count() == 1
    paths_before = set(tmp_path.rglob("*"))
    write_table(spark.range(3), str(tmp_path))
    assert read_table(spark, str(tmp_path)).count() == 3
    assert paths_before < set(tmp_path.rglob("*"))


def test_batch_writes_are_idempotent(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    for batch_id in (0, 1, 1):
        table.write_batch(spark.range(3), batch_id)
    assert table.read().count() == 6


def test_keyed_table_handles_upserts_deletes_and_compaction(spark, tmp_path):
    table, expected = KeyedTable(spark, str(tmp_path), ["key"], compact_every=3), {}
    batches = [
        {"a": 1, "b": 2, None: 0},
        {"a": None},
        {"c": 3},
        {"b": 4, "c": None},
        {"a": 5, None: 6},
        {},
    ]
    for version, batch in enumerate(batches):
        rows = [
            {"key": key, "value": value, "removed": value is None}
            for key, value in batch.items()
        ]
        table.upsert(
            local_table(spark, rows, "key string, value int, removed boolean"), version
        )
        expected = {
            key: value for key, value in (expected | batch).items() if value is not None
        }
        assert dict(table.read().collect()) == expected
    assert dict(table.read(before=3).collect()) == {"b": 2, "c": 3, None: 0}


def test_stream_can_start_from_empty_directory(spark, tmp_path):
    inputs = Inputs(spark, invoices=str(tmp_path))
    assert (
        inputs.stream("invoices").dtypes
        == inputs.arrived("invoices").dtypes
        == [*SCHEMAS["invoices"].types.items()]
    )


def test_large_csv_is_parsed_once_in_parallel(spark, tmp_path):
    lines = (
        f'I-{number},"u,""{number}",5" pipe,1.5,2025-01-02\n'
        for number in range(400_000)
    )
    (tmp_path / "invoices.csv").write_text(
        "invoice_id,user_id,product_id,price,purchase_date\n" + "".join(lines)
    )
    invoices = Inputs(spark, str(tmp_path)).read("invoices")
    assert len(invoices.inputFiles()) > 1 and all(
        file.endswith(".parquet") for file in invoices.inputFiles()
    )
    assert (
        invoices.filter(
            "user_id = concat('u,\"', substr(invoice_id, 3)) AND price = 1.5"
        ).count()
        == 400_000
    )


def test_required_columns_are_configurable(spark, tmp_path):
    (tmp_path / "users.csv").write_text("\ufeffuser_id\n1\n")
    assert Inputs(spark, str(tmp_path), InputConfig({"users": ["user_id"]})).read(
        "users"
    ).first() == ("1", None, None)
    with pytest.raises(ValueError, match="country"):
        Inputs(spark, str(tmp_path), InputConfig({"users": "user_id, country"})).read(
            "users"
        )


def test_keyed_table_input_is_read_as_merged_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["user_id"])
    for version, users in enumerate([{"a": "old", "b": "old"}, {"a": "new"}]):
        rows = [
            {"user_id": user, "segment": segment} for user, segment in users.items()
        ]
        table.upsert(local_table(spark, rows, SCHEMAS["users"].ddl), version)
    assert sorted(Inputs(spark, users=str(tmp_path)).read("users").collect()) == [
        ("a", "new", None),
        ("b", "old", None),
    ]


def test_write_json_converts_non_finite_floats_to_null(spark, tmp_path):
    files.write_json(
        spark, str(tmp_path / "report.json"), {"index": [math.inf, math.nan, 1.5]}
    )
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "index": [None, None, 1.5]
    }
