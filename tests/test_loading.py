"""Tests for the tables loading jobs publish. Row-level results are compared with SQL elsewhere."""

import math
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from stockwright.errors import RequestRejectedError
from stockwright.plans.audits import reconciliation
from stockwright.plans.audits.rules import audit_summary
from stockwright.plans.loading import ingest
from stockwright.plans.loading.datasets import generate_large_dataset, reload_dataset
from stockwright.plans.maintenance.repairs import rebuild_reservations
from stockwright.sources.schemas import STORE_SCHEMAS
from stockwright.sources.store import Store
from tests.tables import assert_same_rows, collect_dicts, read_tables, tuples


def get_added_rows(spark, data_dir, output_dir, table):
    before_df, after_df = (
        Store(spark, path).read(table) for path in (data_dir, output_dir)
    )
    assert before_df.exceptAll(after_df).isEmpty()
    return after_df.exceptAll(before_df)


def assert_store_consistent(spark, store_dir):
    """Assert that all constraints hold and orders reconcile with their lines and history."""
    assert (
        tuples(audit_summary(spark, store_dir).where(F.col("violating_rows") > 0)) == []
    )
    assert reconciliation.reconcile_order_totals(spark, store_dir).isEmpty()
    assert reconciliation.reconcile_order_history(spark, store_dir).isEmpty()
    assert reconciliation.orders_without_lines(spark, store_dir).isEmpty()


@pytest.mark.parametrize(
    ("job", "entity", "table"),
    [
        (ingest.ingest_products, "product", "products"),
        (ingest.ingest_customers, "customer", "customers"),
        (ingest.ingest_orders, "order", "shop_orders"),
    ],
)
def test_each_row_is_appended_or_quarantined_once(
    spark, messy_dir, output_dir, job, entity, table
):
    ingest_log = collect_dicts(job(spark, messy_dir, output_dir))
    rerun_df = job(spark, messy_dir, output_dir)
    assert_same_rows(rerun_df, ingest_log)
    added_df = get_added_rows(spark, messy_dir, output_dir, table).select(
        rerun_df.columns[2:]
    )
    assert_same_rows(added_df, [row for row in ingest_log if not row["sqlstate"]])
    quarantine_df = (
        Store(spark, output_dir)
        .read(f"{entity}_quarantine")
        .select("row_id", "sqlstate")
    )
    assert_same_rows(quarantine_df, [row for row in ingest_log if row["sqlstate"]])


def test_ingest_orders_appends_lines_and_history_with_new_ids(
    spark, messy_dir, output_dir
):
    loaded = collect_dicts(
        ingest.ingest_orders(spark, messy_dir, output_dir).where("sqlstate IS NULL")
    )
    existing = read_tables(messy_dir)
    totals = Counter()
    lines, history = (
        tuples(get_added_rows(spark, messy_dir, output_dir, table))
        for table in ("order_items", "order_status_history")
    )
    for _, order_id, _, quantity, unit_price in lines:
        totals[order_id] += quantity * unit_price
    assert totals == {row["order_id"]: row["total_amount"] for row in loaded}
    creation_events = sorted(
        (row["order_id"], None, row["status"], row["created_at"]) for row in loaded
    )
    assert [row[1:] for row in history] == creation_events
    for rows, table in [(lines, "order_items"), (history, "order_status_history")]:
        assert [row[0] - len(existing[table]) for row in rows] == list(
            range(1, len(rows) + 1)
        )


@pytest.mark.parametrize(
    ("job", "quarantine"),
    [
        (ingest.merge_stock_counts, "stock_quarantine"),
        (ingest.upsert_products, "catalogue_quarantine"),
    ],
)
def test_upsert_is_idempotent(spark, messy_dir, output_dir, job, quarantine):
    merged = collect_dicts(job(spark, messy_dir, output_dir))
    rerun_df = job(spark, messy_dir, output_dir)
    assert_same_rows(rerun_df, [row | {"action": "unchanged"} for row in merged])
    sqlstates = tuples(Store(spark, output_dir).read(quarantine), "sqlstate")
    assert set(sqlstates) >= {("23502",), ("23503",), ("23514",)}


def test_reload_matches_individual_loads_into_empty_store(
    spark, data_dir, make_store, tmp_path
):
    tables = read_tables(data_dir)
    stepwise_dir = tmp_path / "stepwise"
    reloaded_dir = tmp_path / "reloaded"
    staging_dir = make_store(
        **{name: tables[name] for name in ("categories", "warehouses", "import_rows")}
    )
    steps = [ingest.ingest_products, ingest.ingest_customers, ingest.merge_stock_counts]
    for step in [*steps, ingest.ingest_orders, rebuild_reservations]:
        step(spark, staging_dir, stepwise_dir)

    summary = {
        row[0]: row[1:] for row in tuples(reload_dataset(spark, data_dir, reloaded_dir))
    }
    control_columns = {
        "products": "price",
        "inventory": "quantity_reserved",
        "shop_orders": "total_amount",
    }
    for table in STORE_SCHEMAS:
        expected = collect_dicts(Store(spark, stepwise_dir).read(table))
        assert_same_rows(Store(spark, reloaded_dir).read(table), expected)
        control_total = (
            sum(row[control_columns[table]] for row in expected)
            if table in control_columns
            else None
        )
        control_total = (
            summary["shop_orders"][1] if table == "order_items" else control_total
        )
        assert summary[table] == (len(expected), control_total)
    assert summary["shop_orders"][0] == summary["order_status_history"][0] > 0


@pytest.fixture
def seed_dir(make_store):
    warehouses = [
        {"warehouse_id": number, "code": f"WH{number}"} for number in (5, 70, 900)
    ]
    return make_store(
        categories=[{"name": "Home"}, {"name": "Garden"}], warehouses=warehouses
    )


@pytest.mark.parametrize("size", [None, 2000])
def test_generated_store_is_consistent(spark, seed_dir, output_dir, size):
    orders = collect_dicts(generate_large_dataset(spark, seed_dir, output_dir, size))
    assert_store_consistent(spark, output_dir)
    assert reconciliation.reconcile_reservations(spark, output_dir).isEmpty()

    store, size = Store(spark, output_dir), size or 10
    counts = [
        store.read(table).count() for table in ("products", "customers", "inventory")
    ]
    assert (counts, len(orders)) == ([size, size, 3 * size], 10 * size)
    assert_same_rows(store.read("shop_orders"), orders)
    line_counts_df = store.read("order_items").groupBy("order_id").count()
    assert_same_rows(line_counts_df.toDF("order_id", "line_count"), orders)


def test_generated_orders_match_expected_distributions(spark, seed_dir):
    orders = sorted(
        collect_dicts(generate_large_dataset(spark, seed_dir, size=5000)),
        key=lambda row: row["order_id"],
    )
    timestamps = [order["created_at"] for order in orders]
    assert [order["order_id"] for order in orders] == list(range(1, 50_001))
    assert timestamps == sorted(timestamps)
    assert timestamps[0] >= datetime(2024, 1, 1, tzinfo=UTC)
    assert timestamps[-1] < datetime(2026, 9, 24, tzinfo=UTC)

    recent_share = 14 / 997
    distributions = {
        "status": {
            "cancelled": 0.05 * (1 - recent_share),
            "delivered": 0.95 * (1 - recent_share),
        }
        | dict.fromkeys(["pending", "paid", "shipped"], recent_share / 3),
        "warehouse_id": dict.fromkeys([5, 70, 900], 1 / 3),
        "line_count": dict.fromkeys([1, 2, 3, 4], 1 / 4),
    }
    for column, expected in distributions.items():
        counts = Counter(order[column] for order in orders)
        assert counts.keys() == expected.keys()
        for value, share in expected.items():
            stddev = math.sqrt(len(orders) * share * (1 - share))
            assert abs(counts[value] - share * len(orders)) <= 4 * stddev
    low_customer_id_share = sum(order["customer_id"] <= 625 for order in orders) / len(
        orders
    )
    assert low_customer_id_share == pytest.approx(0.25, abs=0.01)


def test_generation_is_deterministic_for_given_seed(spark, seed_dir, configure):
    baseline = tuples(generate_large_dataset(spark, seed_dir, size=50, seed=1))
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert tuples(generate_large_dataset(spark, seed_dir, size=50, seed=1)) == baseline
    assert tuples(generate_large_dataset(spark, seed_dir, size=50, seed=2)) != baseline


def test_generation_requires_warehouse(spark, make_store):
    with pytest.raises(RequestRejectedError, match="22023"):
        generate_large_dataset(spark, make_store(categories=[{}]))
