"""Integration tests for chained jobs: upload ingestion, recommendation updates and serving from the model registry."""

import json

import pyarrow as pa
import pytest

from softrec.plans import publish
from softrec.plans.artifacts import SavedModels
from softrec.plans.ingest import load_all_uploads
from softrec.queries import workflows
from softrec.queries.sql import load_statement
from softrec.sources.inputs import Inputs
from softrec.sources.outputs import read_table
from tests import shop
from tests.comparison import assert_same_rows, run_sql
from tests.test_uploads import build_expected_records, parse_upload


def get_valid_records(uploads, dataset):
    """Return the records that pass validation, with dates and timestamps formatted as strings."""
    formats = {"created_at": "%Y-%m-%d %H:%M:%S", "purchase_date": "%Y-%m-%d"}
    records = (
        record
        for record in build_expected_records(uploads, dataset)
        if not record["error"]
    )
    return [
        row
        | {name: row[name].strftime(formats[name]) for name in formats if row.get(name)}
        for row in records
    ]


def test_load_exposes_all_valid_records_and_is_idempotent(
    spark, shop_tables, shop_dir, tmp_path
):
    uploads = shop_tables["upload_files"]
    output_dir = tmp_path / "loaded"
    for source_dir in (
        shop.write_tables(tmp_path / "early", {"upload_files": uploads[::2]}),
        shop_dir,
    ):
        load_all_uploads(Inputs(spark, source_dir), str(output_dir))
    paths_before_rerun = set(output_dir.rglob("*"))
    load_all_uploads(Inputs(spark, shop_dir), str(output_dir))
    assert set(output_dir.rglob("*")) == paths_before_rerun
    loaded_keys = (
        Inputs(spark, invoices=str(output_dir / "invoices"))
        .read("invoices")
        .select("file_id", "record_no")
        .collect()
    )
    assert sorted(loaded_keys) == sorted(
        (row["file_id"], row["record_no"])
        for row in get_valid_records(uploads, "invoices")
    )
    assert len(loaded_keys) < len(build_expected_records(uploads, "invoices"))


def test_recommendations_from_uploads(spark, shop_tables, data_root, tmp_path):
    uploads = Inputs(spark, str(data_root / "sf0.01")).read("upload_files").toArrow()
    uploads_by_id = {upload["file_id"]: upload for upload in uploads.to_pylist()}
    records = [
        row
        for row in get_valid_records(uploads, "products")
        if "created_at" in parse_upload(uploads_by_id[row["file_id"]])[1]
    ]
    records.sort(
        key=lambda row: (
            uploads_by_id[row["file_id"]]["uploaded_at"],
            row["file_id"],
            row["record_no"],
        )
    )
    products = {
        row["product_id"]: row
        for row in [*shop_tables["products"].to_pylist(), *records]
    }
    schema = shop_tables["products"].schema
    merged_tables = {
        "products": pa.Table.from_pylist(
            list(products.values()), schema.set(5, pa.field("popularity", "double"))
        )
    }
    for name in ("users", "invoices"):
        merged_tables[name] = pa.concat_tables(
            [
                shop_tables[name],
                shop.create_table_like(
                    shop_tables[name], get_valid_records(uploads, name)
                ),
            ]
        )

    input_dir = shop.write_tables(
        tmp_path / "given", {**shop_tables, "upload_files": uploads}
    )
    actual = workflows.recommend_from_uploads_job(spark, input_dir).toArrow()
    expected = run_sql(
        load_statement("recommend_all_users_job"),
        shop.write_tables(tmp_path / "all", shop_tables | merged_tables),
    )
    uploaded_ids = {row["product_id"] for row in records}
    expected = [
        row | {"uploaded": row["product_id"] in uploaded_ids}
        for row in expected.select(actual.column_names[:-1]).to_pylist()
    ]
    assert_same_rows(actual.to_pylist(), expected)


def test_interrupted_publish_completes_on_retry(
    spark, inputs, shop_tables, shop_dir, tmp_path, monkeypatch
):
    model = SavedModels.load(inputs, ["full_5"]).model("full_5")
    output_dir = str(tmp_path / "published")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(publish, "_differences", lambda *_: 1 / 0)
        publish.publish_changes(inputs, model, output_dir)
    actual = publish.publish_changes(inputs, model, output_dir).toArrow().to_pylist()

    merged_products = run_sql(
        load_statement("merge_catalogue_changes"), shop_dir
    ).drop_columns(["origin", "change_id"])
    updated_dir = shop.write_tables(
        tmp_path / "edited", {**shop_tables, "products": merged_products}
    )
    catalogue_ids = set(
        run_sql(load_statement("clean_products"), updated_dir)["product_id"].to_pylist()
    )
    old_recs, new_recs = (
        {(row["user_id"], row["product_id"]): row for row in recs.to_pylist()}
        for recs in (
            run_sql(load_statement("recommend_balanced"), input_dir)
            for input_dir in (shop_dir, updated_dir)
        )
    )
    expected = []
    for user_id, product_id in old_recs | new_recs:
        before = old_recs.get((user_id, product_id), {})
        after = new_recs.get((user_id, product_id), {})
        status = (
            ("kept" if before else "added")
            if after
            else ("displaced" if product_id in catalogue_ids else "withdrawn")
        )
        ranks = {
            "old_rank": before.get("rank"),
            "new_rank": after.get("rank"),
            "final_score": after.get("final_score"),
        }
        expected.append(
            {"user_id": user_id, "product_id": product_id, "status": status, **ranks}
        )
    assert_same_rows(actual, expected)
    assert len({row["status"] for row in actual}) == 4
    assert_same_rows(
        read_table(spark, f"{output_dir}/recommendations").toArrow().to_pylist(),
        list(new_recs.values()),
    )
