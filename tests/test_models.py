"""Models outperform their baselines on held-out orders without data leakage."""

from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from stockwright.plans.models.cancellation import predict_order_cancellation
from stockwright.plans.models.demand import forecast_product_demand
from stockwright.plans.models.recommendations import recommend_products
from stockwright.plans.models.segments import segment_customers
from stockwright.sources.store import Store
from tests.messy import generate_messy_tables
from tests.tables import assert_same_rows, collect_dicts, read_tables, tuples

APRIL = datetime(2026, 4, 1, tzinfo=UTC)
JUNE = datetime(2026, 6, 1, tzinfo=UTC)
SOLD_STATUSES = ("paid", "shipped", "delivered")


def sold_lines(tables):
    sold = {
        row["order_id"]: row
        for row in tables["shop_orders"]
        if row["status"] in SOLD_STATUSES
    }
    return [
        line | sold[line["order_id"]]
        for line in tables["order_items"]
        if line["order_id"] in sold
    ]


def read_metrics(spark, output_dir, table):
    (metrics,) = tuples(Store(spark, output_dir).read(table), "model", "baseline")
    return metrics


def area_under_roc(labels, scores):
    ranks = pd.Series(scores).rank()
    n_pos = sum(labels)
    return (ranks[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def test_demand_forecasts(spark, data_dir, sample_dir, output_dir):
    tables, units = read_tables(data_dir), Counter()
    for line in sold_lines(tables):
        units[line["product_id"], (line["created_at"] - JUNE) // timedelta(28)] += line[
            "quantity"
        ]
    product_ids = [row["product_id"] for row in tables["products"]]
    result = forecast_product_demand(spark, data_dir, output_dir)
    assert_same_rows(
        result.drop("forecast_units"),
        [(p, units[p, -1], units[p, 0]) for p in product_ids],
    )

    _, baseline, actual, forecast = np.array(tuples(result)).T
    errors = abs(forecast - actual).sum(), abs(baseline - actual).sum()
    assert (forecast >= 0).all()
    assert read_metrics(spark, output_dir, "forecast_quality") == errors
    assert data_dir != sample_dir or errors[0] < 0.9 * errors[1]


def test_forecast_tracks_steady_bulk_demand_and_ignores_outlier_order(
    spark, sample_dir, make_store, output_dir
):
    tables = read_tables(sample_dir)
    tables["products"] += [{"product_id": 1}, {"product_id": 2}]
    sales = [(day, 1, 100) for day in range(-800, 28)] + [(-40, 2, 5000)]
    for order_id, (day, product_id, quantity) in enumerate(sales):
        ts = JUNE + timedelta(day)
        tables["shop_orders"].append(
            {"order_id": order_id, "status": "paid", "created_at": ts}
        )
        line = {"order_id": order_id, "product_id": product_id, "quantity": quantity}
        tables["order_items"].append(line)
    result = forecast_product_demand(spark, make_store(**tables), output_dir)
    assert tuples(result.where("product_id < 3")) == [
        (1, 2800, 2800, 2800),
        (2, 0, 0, 0),
    ]
    model_error, baseline_error = read_metrics(spark, output_dir, "forecast_quality")
    assert model_error < baseline_error


def test_fit_raises_when_not_converged(spark, messy_dir, monkeypatch):
    for module in ("quality", "segments"):
        monkeypatch.setattr(f"stockwright.plans.models.{module}.MAX_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="k-means did not converge"):
        segment_customers(spark, messy_dir)


def test_cancellation_probabilities(spark, data_dir, sample_dir, output_dir):
    holdout = [
        row
        for row in read_tables(data_dir)["shop_orders"]
        if row["created_at"] >= APRIL
    ]
    holdout.sort(key=lambda row: row["order_id"])
    labels = [
        {"cancelled": True, "delivered": False}.get(row["status"]) for row in holdout
    ]
    ids, actual_labels, probabilities = zip(
        *tuples(predict_order_cancellation(spark, data_dir, output_dir))
    )
    assert (list(ids), list(actual_labels)) == (
        [row["order_id"] for row in holdout],
        labels,
    )
    assert all(0 <= probability <= 1 for probability in probabilities)

    labeled = [index for index, label in enumerate(labels) if label is not None]
    aucs = [
        area_under_roc(
            [labels[index] for index in labeled], [scores[index] for index in labeled]
        )
        for scores in (probabilities, [float(row["total_amount"]) for row in holdout])
    ]
    assert read_metrics(spark, output_dir, "cancellation_quality") == pytest.approx(
        aucs
    )
    assert data_dir != sample_dir or aucs[0] > aucs[1]


def test_recommendations(spark, data_dir, sample_dir, output_dir):
    tables = read_tables(data_dir)
    train = defaultdict(set)
    holdout = defaultdict(set)
    for line in sold_lines(tables):
        purchases = train if line["created_at"] < APRIL else holdout
        purchases[line["customer_id"]].add(line["product_id"])
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    active_products = [
        row["product_id"] for row in tables["products"] if row["is_active"]
    ]
    active_products.sort(key=lambda product: (-buyer_counts[product], product))
    recommended = defaultdict(dict)
    for customer, rank, product in tuples(
        recommend_products(spark, data_dir, output_dir)
    ):
        recommended[customer][product] = rank

    eligible_customers = train.keys() & {
        row["customer_id"] for row in tables["customers"]
    }
    assert recommended.keys() <= eligible_customers
    model_hits = baseline_hits = 0
    for customer in eligible_customers:
        candidates = [
            product for product in active_products if product not in train[customer]
        ]
        assert recommended[customer].keys() <= set(candidates)
        assert list(recommended[customer].values()) == list(
            range(1, len(candidates[:10]) + 1)
        )
        model_hits += not holdout[customer].isdisjoint(recommended[customer])
        baseline_hits += not holdout[customer].isdisjoint(candidates[:10])
    assert read_metrics(spark, output_dir, "recommendation_quality") == (
        model_hits,
        baseline_hits,
    )
    assert data_dir != sample_dir or model_hits > baseline_hits


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (forecast_product_demand, JUNE, ["product_id", "forecast_units"]),
        (predict_order_cancellation, APRIL, ["order_id", "cancel_probability"]),
        (recommend_products, APRIL, ["customer_id", "suggestion_rank", "product_id"]),
    ],
)
def test_holdout_labels_do_not_leak(spark, messy_dir, make_store, job, cutoff, columns):
    tables = generate_messy_tables(seed=7)
    for order in tables["shop_orders"]:
        if order["created_at"] >= cutoff:
            order["status"] = (
                "cancelled" if order["status"] in SOLD_STATUSES else "delivered"
            )
    expected = tuples(job(spark, messy_dir), *columns)
    assert_same_rows(job(spark, make_store(**tables)).select(columns), expected)


def test_segments_have_lower_inertia_than_revenue_quintiles(spark, sample_dir):
    rows = collect_dicts(segment_customers(spark, sample_dir))
    rows.sort(key=lambda row: (row["revenue"], row["customer_id"]))
    features = [
        [row["recency_days"], row["order_count"], float(row["revenue"])] for row in rows
    ]
    points = np.log1p(np.maximum(features, 0))
    points = (points - points.mean(0)) / points.std(0)
    segments = np.array([row["segment"] for row in rows])
    assert set(segments) == set(range(5))

    groups = [points[segments == segment] for segment in range(5)]
    distances = np.stack(
        [np.linalg.norm(points - group.mean(0), axis=1) for group in groups]
    )
    assert (distances.argmin(0) == segments).mean() >= 0.97

    def compute_inertia(clusters):
        return sum(((cluster - cluster.mean(0)) ** 2).sum() for cluster in clusters)

    assert compute_inertia(groups) < compute_inertia(np.array_split(points, 5))


def test_segments_report_rfm_features_for_every_known_buyer(spark, messy_dir):
    tables = read_tables(messy_dir)
    orders_by_customer = defaultdict(list)
    for order in tables["shop_orders"]:
        if order["status"] in SOLD_STATUSES:
            orders_by_customer[order["customer_id"]].append(order)
    expected = [
        (
            customer["customer_id"],
            (
                date(2026, 9, 24) - max(order["created_at"] for order in orders).date()
            ).days,
            len(orders),
            sum(order["total_amount"] for order in orders),
        )
        for customer in tables["customers"]
        if (orders := orders_by_customer[customer["customer_id"]])
    ]
    assert_same_rows(segment_customers(spark, messy_dir).drop("segment"), expected)


def test_customers_with_identical_features_share_a_segment(spark, make_store):
    totals = ["5.00", "5.00", "90.00"]
    orders = [
        {"customer_id": customer_id, "status": "paid", "total_amount": total}
        for customer_id, total in enumerate(totals, 1)
    ]
    segments_df = segment_customers(
        spark, make_store(customers=[{}] * 3, shop_orders=orders)
    )
    first, second, third = dict(tuples(segments_df, "customer_id", "segment")).values()
    assert first == second != third
