"""Jobs that build on what other jobs have published."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from stockwright.jobs import JOBS
from stockwright.plans import week
from stockwright.plans.audits.reconciliation import reconcile_order_totals
from stockwright.plans.loading.datasets import grow_existing_store, reload_dataset
from stockwright.plans.reports import daily
from stockwright.plans.serving.orders import create_orders
from stockwright.plans.serving.statuses import record_direct_status_changes
from stockwright.shop import Shop
from stockwright.sources.schemas import SCHEMAS, STORE_SCHEMAS
from stockwright.sources.store import Store
from stockwright.streaming import orders, requests
from stockwright.streaming.live import stream_live_store
from tests.messy import generate_messy_tables
from tests.sequential import SequentialShop
from tests.tables import (
    assert_same_rows,
    collect_dicts,
    run_reference_sql,
    read_tables,
    tuples,
    write_tables,
)
from tests.test_serving import serve_mixed

STREAMING_JOBS = sorted(name for name in JOBS if name.startswith("stream_"))


def export_store(spark, store_dir, folder):
    """The store's present tables as plain files, which DuckDB can read."""
    store = Store(spark, store_dir)
    return write_tables(
        folder, **{table: collect_dicts(store.read(table)) for table in STORE_SCHEMAS}
    )


def assert_daily_sales_match_rebuild(spark, store_dir, folder):
    table = daily.read_daily_sales(spark, store_dir, date(1900, 1, 1), date(2100, 1, 1))
    assert_same_rows(
        table, run_reference_sql("daily_sales", export_store(spark, store_dir, folder))
    )


@pytest.fixture(scope="module")
def chained(spark, messy_dir, tmp_path_factory):
    """Each stream's rows from the input and then from that output. They run side by side."""
    folder = tmp_path_factory.mktemp("chained")

    def run_twice(name):
        places = [messy_dir, folder / name / "first", folder / name / "second"]
        return [tuples(JOBS[name](spark, *step)) for step in pairwise(places)]

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_twice, name) for name in STREAMING_JOBS}


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_a_stream_on_its_own_output_counts_nothing_twice(chained, name):
    first, second = chained[name].result()
    assert second == first != []


def test_the_inventory_summary_counts_another_job_s_reservations(
    spark, messy_dir, output_dir
):
    requests.stream_reserve_stock(spark, messy_dir, output_dir)
    summary = tuples(requests.stream_inventory_summary(spark, messy_dir, output_dir))
    assert summary == tuples(requests.stream_inventory_summary(spark, messy_dir))


def test_a_refresh_takes_in_what_other_jobs_changed(
    spark, messy_dir, output_dir, tmp_path
):
    daily.daily_sales(spark, messy_dir, output_dir)
    record_direct_status_changes(spark, messy_dir, output_dir)
    changes = daily.refresh_daily_sales(spark, messy_dir, output_dir)
    assert_same_rows(changes, run_reference_sql("refresh_daily_sales", messy_dir))

    create_orders(spark, messy_dir, output_dir)
    last_id = max(row["order_id"] for row in read_tables(messy_dir)["shop_orders"])
    Shop(spark, messy_dir, output_dir).update(
        "shop_orders", f"order_id > {last_id}", status="paid"
    )
    assert not daily.refresh_daily_sales(spark, messy_dir, output_dir).isEmpty()
    assert_daily_sales_match_rebuild(spark, output_dir, tmp_path / "export")


def test_a_reload_leaves_no_log_of_the_old_data(spark, messy_dir, output_dir, tmp_path):
    create_orders(spark, messy_dir, tmp_path / "served")
    daily.daily_sales(spark, tmp_path / "served", output_dir)
    reload_dataset(spark, tmp_path / "served", output_dir)
    for store in (
        Store(spark, output_dir),
        Store(spark, tmp_path / "served", output_dir),
    ):
        assert not store.has("order_decisions") and not store.has("daily_sales")
        assert all(map(store.has, SCHEMAS))


def test_a_store_grows_beside_its_rows(spark, messy_dir, output_dir):
    result = tuples(grow_existing_store(spark, messy_dir, output_dir, size=300))
    before = read_tables(messy_dir)
    store = Store(spark, output_dir)
    after = {table: collect_dicts(store.read(table)) for table in STORE_SCHEMAS}
    new = {}
    for table in (
        "products",
        "customers",
        "shop_orders",
        "order_items",
        "order_status_history",
    ):
        column = store.read(table).columns[0]
        last = max(
            row.get(column, -(2**63)) for name in STORE_SCHEMAS for row in before[name]
        )
        assert_same_rows(store.read(table).where(F.col(column) <= last), before[table])
        new[table] = sorted(
            row[column] - last for row in after[table] if row[column] > last
        )
        assert new[table] == list(range(1, len(new[table]) + 1))
    assert 3000 <= len(new.pop("order_items")) <= 12_000
    assert list(map(len, new.values())) == [300, 300, 3000, 3000]
    assert tuples(reconcile_order_totals(spark, output_dir)) == tuples(
        reconcile_order_totals(spark, messy_dir)
    )

    sites = {
        order["order_id"]: order["warehouse_id"]
        for order in after["shop_orders"]
        if order["status"] in ("pending", "paid")
    }
    demand = Counter()
    for line in after["order_items"]:
        demand[line["product_id"], sites.get(line["order_id"])] += line["quantity"]
    stored = {
        tuple(row.values())[:2]: tuple(row.values())[2:] for row in before["inventory"]
    }
    assert len(result) == len(stored) + 300 * len(before["warehouses"])
    for *key, generated, on_hand, reserved, on_hand_change, reserved_change in result:
        needed, old = demand[*key], stored.get(tuple(key))
        assert generated == (old is None) == (on_hand_change is None)
        if generated:
            assert reserved == needed <= on_hand <= max(needed, 499)
        else:
            assert (on_hand, reserved) == (
                (max(old[0], needed), needed) if needed > 0 else old
            )
            assert (on_hand - on_hand_change, reserved - reserved_change) == old
    assert store.has("column_statistics")


def test_generated_keys_avoid_stored_ones(spark, make_store, output_dir):
    folder = make_store(
        categories=[{}],
        warehouses=[{}],
        products=[{"sku": "S1-GEN-000001"}],
        customers=[{"email": "S2.customer000001@example.com"}],
    )
    grow_existing_store(spark, folder, output_dir)
    assert JOBS["audit_unique_keys"](spark, output_dir).isEmpty()
    assert JOBS["audit_check_constraints"](spark, output_dir).isEmpty()


def test_a_stopped_week_ends_like_its_jobs_run_one_by_one(
    spark, messy_dir, output_dir, tmp_path, monkeypatch
):
    def stop(*_):
        raise ConnectionError("made-up failure in the middle of the week")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(week, "STEPS", (*week.STEPS[:-1], stop))
        week.run_trading_week(spark, messy_dir, output_dir)
    figures = week.run_trading_week(spark, messy_dir, output_dir)
    assert_daily_sales_match_rebuild(spark, output_dir, tmp_path / "export")

    folder = messy_dir
    for job in week.STEPS:
        job(spark, folder, folder := tmp_path / job.__name__)
    final = read_tables(tmp_path / "export")
    for table in STORE_SCHEMAS:
        assert_same_rows(Store(spark, folder).read(table), final[table])

    days = run_reference_sql("daily_sales", tmp_path / "export")
    amounts = [
        ("status", row["status"], row["total_amount"]) for row in final["shop_orders"]
    ]
    amounts += [("sales_day", str(row["sales_date"]), row["revenue"]) for row in days]
    amounts += [
        (
            "warehouse",
            str(row["warehouse_id"]),
            row["quantity_on_hand"] - row["quantity_reserved"],
        )
        for row in final["inventory"]
    ]
    counts = Counter(row[:2] for row in amounts)
    sums = Counter()
    for *key, amount in amounts:
        sums[*key] += amount
    assert_same_rows(
        figures.where("metric != 'table'"), [(*k, counts[k], sums[k]) for k in counts]
    )
    sizes = tuples(figures.where("metric = 'table'"), "item", "row_count")
    assert dict(sizes) == {table: len(final[table]) for table in STORE_SCHEMAS}


def expected_live_overview(shop, last_history_id):
    recorded = shop.tables["order_status_history"]
    written = Counter(
        row["order_id"] for row in recorded if row["history_id"] > last_history_id
    )
    for product in shop.products:
        shelves = [row for row in shop.stock.values() if row["product_id"] == product]
        on_hand = sum(row["quantity_on_hand"] for row in shelves)
        reserved = sum(row["quantity_reserved"] for row in shelves)
        lines = [
            line | shop.orders[line["order_id"]]
            for line in shop.tables["order_items"]
            if line["product_id"] == product and line["order_id"] in shop.orders
        ]
        sold = [
            line for line in lines if line["status"] in ("paid", "shipped", "delivered")
        ]
        yield (
            *(product, on_hand, reserved, on_hand - reserved),
            sum(
                line["quantity"]
                for line in lines
                if line["status"] in ("pending", "paid")
            ),
            sum(line["quantity"] for line in sold),
            sum(line["quantity"] * line["unit_price"] for line in sold),
            sum(written[order] for order in {line["order_id"] for line in lines}),
        )


def test_the_live_store_serves_both_feeds_over_two_runs(
    spark, messy_dir, output_dir, tmp_path
):
    tables = generate_messy_tables(seed=7)
    shop = SequentialShop(messy_dir)
    last_history_id = max(
        row["history_id"] for row in shop.tables["order_status_history"]
    )
    middle = shop.feed("status_requests")[100]["request_id"]
    early = {
        feed: [row for row in tables[feed] if row["request_id"] < middle]
        for feed in ("stock_requests", "status_requests")
    }
    stream_live_store(
        spark, write_tables(tmp_path / "early", **tables | early), output_dir
    )
    result = stream_live_store(spark, messy_dir, output_dir)

    expected = serve_mixed(shop)
    assert_same_rows(
        Store(spark, output_dir).read("request_decisions").drop("message"), expected
    )
    assert_same_rows(result, expected_live_overview(shop, last_history_id))
    shop.assert_published(Store(spark, output_dir))


def test_the_live_store_knows_its_new_orders_and_other_writers(
    spark, make_store, output_dir, tmp_path
):
    items = '[{"product_id":1,"quantity":4}]'
    order = {"kind": "order", "customer_id": 1, "warehouse_id": 1, "items_json": items}
    steps = {
        10: "1 paid",
        25: "1 cancelled",
        28: "2 paid",
        35: "2 cancelled",
        45: "3 paid",
    }
    folder = make_store(
        customers=[{}],
        products=[{}],
        warehouses=[{}],
        inventory=[{"quantity_on_hand": 5}],
        stock_requests=[order | {"request_id": turn} for turn in (10, 20, 30, 40, 50)],
        status_requests=[
            {"request_id": turn, "order_id": int(step[0]), "new_status": step[2:]}
            for turn, step in steps.items()
        ],
    )
    assert tuples(stream_live_store(spark, folder, output_dir)) == [
        (1, 5, 4, 1, 4, 4, 40, 6)
    ]
    shop = SequentialShop(folder)
    serve_mixed(shop)
    shop.assert_published(Store(spark, output_dir))

    Shop(spark, folder, output_dir).update_order_status(3, "cancelled")
    assert tuples(stream_live_store(spark, folder, output_dir)) == [
        (1, 5, 0, 5, 0, 0, 0, 6)
    ]
