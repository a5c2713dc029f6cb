"""Build a small retail test dataset from the smallest sample tables plus synthetic edge-case rows."""

from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from softrec.sources.schemas import SCHEMAS

MARCH = datetime(2026, 3, 3, 10, 30, tzinfo=UTC)
JUNE = datetime(2025, 6, 1, tzinfo=UTC)
YEAR_END = datetime(2025, 12, 29, tzinfo=UTC)


def product(product_id: str, **overrides) -> dict:
    defaults = {
        "category": "Fasteners",
        "price": 20.0,
        "rating": 4.0,
        "popularity": 900,
        "discount_pct": 5.0,
    }
    return {
        "product_id": product_id,
        "product_name": "bolt",
        **defaults,
        "created_at": "2023-05-06",
        **overrides,
    }


def make_line_item(user_id: str | None, product_id: str | None, **overrides) -> dict:
    defaults = {
        "invoice_id": "I-1",
        "price": 20.0,
        "purchase_date": "2025-06-01",
        "received_at": JUNE,
    }
    return {"user_id": user_id, "product_id": product_id, **defaults, **overrides}


def make_product_change(
    change_id: int,
    product_id: str,
    offset_hours: int,
    deleted: bool = False,
    **overrides,
) -> dict:
    row = {"product_id": product_id} if deleted else product(product_id, **overrides)
    return {
        "change_id": change_id,
        "changed_at": MARCH + timedelta(hours=offset_hours),
        "deleted": deleted,
        **row,
    }


def build_edge_case_tables(input_dir: Path) -> dict[str, pa.Table]:
    tables = {name: pq.read_table(input_dir / f"{name}.parquet") for name in SCHEMAS}
    high_score_attrs = {"rating": 5.0, "popularity": 9000, "discount_pct": 60.0}
    products = [
        *(
            product(f"twin-{suffix}", **high_score_attrs)
            for suffix in ("b", "a", "é", "Z")
        ),
        product(
            "007",
            product_name='say "hi",\r\nthen go ',
            category='Odd, "quoted" ',
            **{**high_score_attrs, "price": 50.0},
        ),
        product("blank", product_name="", category="", created_at="", price=150.0),
        product(
            "gaps",
            product_name=None,
            category=None,
            price=None,
            rating=nan,
            popularity=None,
            discount_pct=inf,
        ),
        product("edge", price=500.0, created_at="2023-02-30", popularity=-5),
        product("placeholder", price=99999.0, created_at="2023-01-01 24:00:00"),
        product(
            "yacht",
            price=2_500_000.0,
            created_at="2024-12-31T23:59:59",
            **high_score_attrs,
        ),
        product("free", price=0.0),
        product("refund", price=-3.0),
        product("upper", category="FASTENERS", price=2.675, created_at="2023-05-06\n"),
    ]
    all_product_ids = [
        *tables["products"]["product_id"].to_pylist(),
        *(row["product_id"] for row in products),
    ]
    users = [
        {"user_id": user_id, "segment": None, "preferred_category": category}
        for user_id, category in [
            ("owns-all", "Fasteners"),
            ("owns-most", "\tfasteners "),
            ("once", "  "),
            ("unpriced", "Garden"),
            ("unpriced", "Fasteners"),
            ("strangers-only", ""),
            ('a,"b" ', None),
            ("0042", 'odd, "quoted"'),
            ("", None),
            (None, "Fasteners"),
        ]
    ]
    invoices = [
        *(make_line_item("owns-all", product_id) for product_id in all_product_ids),
        *(
            make_line_item("owns-most", product_id)
            for product_id in all_product_ids[12:]
        ),
        *(
            make_line_item(
                "owns-most",
                product_id,
                purchase_date="2025-11-01",
                received_at=YEAR_END,
            )
            for product_id in all_product_ids[:8]
        ),
        make_line_item("once", "twin-a", invoice_id=None),
        *(
            make_line_item("unpriced", "edge", price=price, purchase_date="2025-6-1")
            for price in (None, nan, inf)
        ),
        make_line_item("strangers-only", "nowhere", price=-4.0),
        make_line_item("strangers-only", "free", price=0.0),
        make_line_item("strangers-only", None, received_at=YEAR_END),
        make_line_item("0042", "007", purchase_date="2025-12-24"),
        make_line_item("42", "007", purchase_date="2025-02-29"),
        make_line_item(None, "twin-b"),
    ]
    requests = [
        {"user_id": "owns-all"},
        {"user_id": "owns-most", "top_n": 200},
        {"user_id": "once", "top_n": 0},
        {
            "user_id": "once",
            "diversity_weight": inf,
            "price_min": nan,
            "price_max": inf,
        },
        {"user_id": "once", "strategy": "diverse", "diversity_weight": -2.0},
        {"user_id": "once", "strategy": "new", "diversity_weight": 3.0},
        {
            "user_id": "unpriced",
            "price_min": 50.0,
            "price_max": 50.0,
            "strategy": "New",
        },
        {"user_id": 'a,"b" ', "category_filter": " FASTENERS\n"},
        {"user_id": 'a,"b" ', "strategy": "contrary"},
        {"user_id": "0042", "strategy": "contrary"},
        {"user_id": "0042", "strategy": "indifferent"},
        {"user_id": "0042", "category_filter": " "},
        {"user_id": "0042", "price_min": 9.0, "price_max": 1.0},
        {"user_id": "", "top_n": -1},
        {"user_id": "0042", "top_n": -1},
    ]
    requests = [
        {"request_id": 900_000 + i, "requested_at": MARCH, **row}
        for i, row in enumerate(requests)
    ]
    changes = [
        make_product_change(900_002, "twin-a", 5, deleted=True),
        make_product_change(900_003, "twin-a", 1),
        make_product_change(900_005, "twin-b", 2, price=333.0),
        make_product_change(900_004, "twin-b", 2, price=0.0),
        make_product_change(900_006, "edge", 1, price=-1.0),
        make_product_change(900_007, "free", 1, price=nan, category=None),
        make_product_change(900_008, "novel", 1, deleted=True),
        make_product_change(
            900_009, "novel", 2, price=9_000_000.0, category="Unheard Of"
        ),
        make_product_change(900_010, "never-listed", 1, deleted=True),
    ]
    strategies = [
        {"strategy": "balanced", "component": "rating_score", "weight": 9.0},
        {"strategy": "indifferent", "component": "mood_score", "weight": 1.0},
        *(
            {"strategy": "contrary", "component": component, "weight": weight}
            for component, weight in [
                ("cluster_probability_score", -0.3),
                ("price_similarity_score", -0.4),
                ("rating_score", 0.1),
                ("diversity_score", -0.2),
            ]
        ),
    ]
    edge_case_rows = {
        "products": products,
        "users": users + users[:2],
        "invoices": invoices + invoices[-4:],
        "rec_requests": requests + requests[:2],
        "product_changes": changes + changes[:3],
        "custom_strategies": strategies,
    }
    return {
        name: pa.concat_tables(
            [table, create_table_like(table, edge_case_rows.get(name, []))]
        )
        for name, table in tables.items()
    }


def create_table_like(table: pa.Table, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, table.schema)


def write_tables(output_dir: Path, tables: dict[str, pa.Table]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
