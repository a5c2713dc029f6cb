"""Compare the customer segment jobs with plain Python on synthetic data where one reseller buys almost all products."""

import csv
import json
import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from numpy.testing import assert_allclose

from softrec.operators.mixture.model import Mixture
from softrec.plans.segments import SegmentModel, profile_segments, recommend_by_segment
from softrec.queries import segments
from softrec.queries.sql import load_statement
from softrec.sources.inputs import Inputs
from tests import shop, textbook
from tests.comparison import run_sql

CATALOGUE = [f"p{number}" for number in range(40)]


@pytest.fixture(scope="module")
def lines():
    rng, rows = random.Random(0), []
    for user in range(90):
        for invoice in range([1, 4, 12][user % 3]):
            day = datetime(2025, 1, 1, tzinfo=UTC) + timedelta(rng.randrange(360))
            values = {
                "price": rng.uniform(1, 90),
                "purchase_date": f"{day:%Y-%m-%d}",
                "received_at": day,
            }
            product = rng.choice([*CATALOGUE[user % 3 * 5 :][:12], "free", "unknown"])
            rows.append(
                shop.make_line_item(
                    f"u{user}", product, invoice_id=f"{user}-{invoice}", **values
                )
            )
    rows += [
        shop.make_line_item("reseller", product, invoice_id=product)
        for product in CATALOGUE[3:]
    ] * 3
    return [
        *rows,
        shop.make_line_item("undated", "p39", purchase_date="soon"),
        shop.make_line_item("stranger", "p38"),
        shop.make_line_item(None, "p1"),
    ]


@pytest.fixture(scope="module")
def folder(lines, shop_tables, tmp_path_factory):
    users = [
        *(f"u{user}" for user in range(90)),
        "u1",
        "reseller",
        "undated",
        "idle",
        None,
    ]
    rows = {
        "products": [
            *(shop.product(name, category=name[-1]) for name in CATALOGUE),
            shop.product("free", price=0.0),
        ],
        "users": [{"user_id": user} for user in users],
        "invoices": lines,
    }
    return shop.write_tables(
        tmp_path_factory.mktemp("data"),
        {name: shop.create_table_like(shop_tables[name], rows[name]) for name in rows},
    )


@pytest.fixture(scope="module")
def trained(spark, folder, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("model")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(segments, "new_folder", lambda *_: str(model_dir))
        return segments.train_customer_segments_job(spark, folder).collect(), model_dir


def load_customer_features(folder):
    """Return the behaviour rows keyed by user ID, and the unscaled feature matrix."""
    rows = run_sql(load_statement("user_behaviour_features"), folder).to_pylist()
    rows = {row["user_id"]: row for row in rows if row["recency_days"] is not None}
    raw = [
        (
            row["recency_days"],
            *np.log1p([row["n_invoices"], max(row["total_spend"], 0)]),
        )
        for row in rows.values()
    ]
    return rows, np.array(raw)


def ranking(lines, members):
    buyer_counts = Counter(
        product
        for user, product in {(row["user_id"], row["product_id"]) for row in lines}
        if user in members
    )
    return sorted(
        ((product, buyer_counts[product]) for product in CATALOGUE),
        key=lambda entry: (-entry[1], entry[0]),
    )


def test_training_selects_and_saves_best_model_by_bic(spark, folder, trained):
    (rows, model_dir), (_, raw) = trained, load_customer_features(folder)
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    assert [row.n_components for row in rows] == [3, 4, 5, 6, 7]
    for row in rows:
        assert_allclose([row.centers, row.spreads], [raw.mean(axis=0), raw.std(axis=0)])
        likelihood = textbook.log_likelihood(
            {"covariance_type": "full", **row.asDict()}, points
        )
        assert row.bic == pytest.approx(
            -2 * 91 * likelihood + (10 * row.n_components - 1) * np.log(row.n_customers)
        )
    best = min(rows, key=lambda row: row.bic)
    assert [row for row in rows if row.selected] == [best]
    assert SegmentModel.load(spark, str(model_dir)).mixture.means.tolist() == best.means
    assert (
        len(json.loads((model_dir / "training_params.json").read_text())["all_results"])
        == 5
    )
    with pytest.raises(FileNotFoundError, match="encoder"):
        SegmentModel.load(spark, folder)


def test_profiles_include_empty_segment(spark, folder, lines, trained, tmp_path):
    centres = np.array([[1.0, -1, -1], [0, 0, 0], [-1, 1, 1], [99, 0, 0]])
    mixture = Mixture(
        "full", np.full(4, 0.25), centres, np.tile(np.eye(3).ravel(), (4, 1))
    )
    model = replace(SegmentModel.load(spark, str(trained[1])), mixture=mixture)
    *rows, empty_segment = profile_segments(
        Inputs(spark, folder), model, str(tmp_path)
    ).collect()
    assert empty_segment[:10] == (3, 0, 0, None, None, None, {}, [], [], None)

    behaviour, raw = load_customer_features(folder)
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    labels = textbook.posterior(mixture.to_row(), points)[0].argmax(axis=1)
    for row in rows:
        members = {
            user: values
            for (user, values), label in zip(behaviour.items(), labels)
            if label == row.cluster_id
        }
        spend = defaultdict(float)
        for category, amount in (
            entry for values in members.values() for entry in values["category_spend"]
        ):
            spend[category] += amount
        metric_columns = ("recency_days", "n_invoices", "total_spend")
        means = [
            np.mean([values[name] for values in members.values()])
            for name in metric_columns
        ]
        assert row[1:6] == pytest.approx((len(members), len(members) / 91, *means))
        assert row.category_spend == pytest.approx(dict(spend))
        assert list(zip(row.top_products, row.top_buyers)) == [
            entry for entry in ranking(lines, members)[:10] if entry[1]
        ]
        assert row.mean_silhouette == pytest.approx(
            textbook.silhouette_scores(points, labels)[labels == row.cluster_id].mean()
        )
    (summary_path,), (profiles_path,) = tmp_path.glob("summary/*/*.csv"), tmp_path.glob(
        "profiles/*/*.txt"
    )
    assert [int(row["size"]) for row in csv.DictReader(summary_path.open())] == [
        row.size for row in (*rows, empty_segment)
    ]
    assert [json.loads(line)["top_products"] for line in profiles_path.open()] == [
        row.top_products for row in (*rows, empty_segment)
    ]


def test_recommendations_by_segment(spark, folder, lines, trained, tmp_path):
    model = SegmentModel.load(spark, str(trained[1]))
    rows = {
        row.user_id: row
        for row in recommend_by_segment(
            Inputs(spark, folder), model, str(tmp_path), 30
        ).collect()
    }
    assert len(rows) == 93 and {
        user for user, row in rows.items() if row.cold_start
    } == {"undated", "idle"}
    assert (
        rows["idle"].probs == model.mixture.weights.tolist()
        and len(rows["reseller"].recommended_products) == 3
    )
    for user, row in rows.items():
        members = {
            other.user_id
            for other in rows.values()
            if other.cluster_id == row.cluster_id and not other.cold_start
        }
        purchased = {line["product_id"] for line in lines if line["user_id"] == user}
        assert (
            row.recommended_products
            == [
                product
                for product, _ in ranking(lines, members)
                if product not in purchased
            ][:30]
        )
        assert (row.cluster_id, row.probability) == (
            np.argmax(row.probs),
            max(row.probs),
        )
    exported = [
        row
        for file in tmp_path.glob("recommendations/*/*.csv")
        for row in csv.DictReader(file.open())
    ]
    exported_by_user = {
        row["customer_id"]: row["recommended_products"].split(", ") for row in exported
    }
    assert exported_by_user == {
        user: row.recommended_products for user, row in rows.items()
    }


def test_assignment_reuses_scaling_and_model_from_last_training(
    spark, folder, lines, shop_tables, tmp_path
):
    train_invoices = shop.create_table_like(
        shop_tables["invoices"],
        [line for line in lines if line["received_at"] < segments.LAST_TRAINING],
    )
    users = Inputs(spark, folder).read("users").toArrow()
    train_users, train_raw = load_customer_features(
        shop.write_tables(
            tmp_path, {**shop_tables, "users": users, "invoices": train_invoices}
        )
    )
    current_users, raw = load_customer_features(folder)
    train_points, points = (
        (values - train_raw.mean(axis=0)) / train_raw.std(axis=0)
        for values in (train_raw, raw)
    )

    rows = {
        row.user_id: row
        for row in segments.assign_customer_segments(spark, folder).collect()
    }
    model = {"covariance_type": "full", **rows["reseller"].asDict()}
    assert rows.keys() == current_users.keys() > train_users.keys()
    assert_allclose([rows[user].features for user in current_users], points, atol=1e-9)
    assert_allclose(
        [rows[user].probs for user in current_users],
        textbook.posterior(model, points)[0],
        atol=1e-9,
    )
    previous_labels = dict(
        zip(train_users, textbook.posterior(model, train_points)[0].argmax(axis=1))
    )
    assert all(
        (row.is_new, row.previous_cluster_id)
        == (user not in train_users, previous_labels.get(user))
        for user, row in rows.items()
    )
