"""Reports return the same results from the sorted copies while scanning far fewer rows."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from stockwright.plans.maintenance.repairs import merge_duplicate_customers
from stockwright.plans.report_store import SORTED_COPIES, build_report_store
from stockwright.plans.serving.mixed import replay_mixed_requests
from stockwright.plans.serving.orders import create_orders
from stockwright.plans.serving.statuses import record_direct_status_changes
from stockwright.shop import Shop
from stockwright.sources.store import Store
from tests.tables import (
    NOON,
    build_arrow_table,
    assert_same_rows,
    run_reference_sql,
    read_tables,
    tuples,
)
from tests.test_chains import export_store


def build_reports(shop, customer_id, order_id, start_date, end_date):
    return [
        shop.best_selling_products(start_date, end_date),
        shop.customer_orders(customer_id),
        shop.order_history(order_id),
        shop.sql(
            f"SELECT * FROM get_best_selling_products('{start_date}', '{end_date}', 10)"
        ),
        shop.sql(f"SELECT * FROM get_customer_orders({customer_id})"),
    ]


def get_max_scanned_rows(df):
    """Execute the query and return the largest output row count of any scan with `order_id`."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    return max(
        scan.metrics().apply("numOutputRows").value()
        for scan in scans
        if "order_id" in scan.schema().fieldNames()
    )


@pytest.mark.parametrize("changed", [False, True])
def test_reports_skip_most_rows(spark, sample_dir, output_dir, configure, changed):
    build_report_store(spark, sample_dir, output_dir)
    if changed:
        replay_mixed_requests(spark, sample_dir, output_dir)
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.exchange.reuse": False})
    order = read_tables(sample_dir)["shop_orders"][5000]
    day = date(2026, 3, 5)
    args = order["customer_id"], order["order_id"], day, day
    baseline, optimized = (
        build_reports(Shop(spark, path), *args) for path in (sample_dir, output_dir)
    )
    for baseline_df, optimized_df in zip(baseline, optimized):
        assert 4 * get_max_scanned_rows(optimized_df) < get_max_scanned_rows(
            baseline_df
        )
        assert changed or tuples(optimized_df) == tuples(baseline_df) != []


def test_order_items_are_pruned_by_order_id_without_sorted_copies(
    spark, make_store, configure
):
    orders = [
        {"customer_id": n // 10, "created_at": NOON + timedelta(n // 10)}
        for n in range(999)
    ]
    store_dir = make_store(
        customers=[{}], shop_orders=[row | {"status": "paid"} for row in orders]
    )
    lines = build_arrow_table(
        "order_items", [{"order_id": n // 9, "product_id": 1} for n in range(9000)]
    )
    pq.write_table(lines, f"{store_dir}/order_items.parquet", row_group_size=500)
    configure({"spark.sql.adaptive.enabled": False, "spark.sql.exchange.reuse": False})
    shop = Shop(spark, store_dir)
    for report in (
        shop.best_selling_products(NOON.date(), NOON.date()),
        shop.customer_orders(1),
    ):
        assert get_max_scanned_rows(report) < 1000 and not report.isEmpty()


def test_orphan_order_items_join_late_arriving_order(spark, make_store, output_dir):
    store_dir = make_store(
        customers=[{}],
        warehouses=[{}],
        order_items=[{"order_id": 1, "product_id": 7}] * 2,
    )
    build_report_store(spark, store_dir, output_dir)
    shop = Shop(spark, store_dir, output_dir)
    columns = ["row_id", "customer_id", "warehouse_id"]
    shop.insert("shop_orders", spark.createDataFrame([(1, 1, 1)], columns))
    shop.update("shop_orders", "true", status="paid")
    best_sellers_df = shop.best_selling_products(date(2000, 1, 1), date(2200, 1, 1))
    assert tuples(best_sellers_df, "product_id", "units_sold") == [(7, 2)]
    assert tuples(shop.customer_orders(1), "status", "item_count") == [("paid", 2)]


@pytest.mark.parametrize("renewed", [False, True])
def test_reports_reflect_changes_after_build(
    spark, messy_dir, output_dir, tmp_path, renewed
):
    build_report_store(spark, messy_dir, output_dir)
    base_dirs = [Store(spark, output_dir).folders(copy.name) for copy in SORTED_COPIES]
    for job in (create_orders, record_direct_status_changes, merge_duplicate_customers):
        job(spark, messy_dir, output_dir)
    export_dir = export_store(spark, output_dir, tmp_path / "export")
    if renewed:
        summary_df = build_report_store(spark, messy_dir, output_dir)
        assert_same_rows(
            summary_df, run_reference_sql("build_report_store", export_dir)
        )
    assert [
        Store(spark, output_dir).folders(copy.name)[:1] for copy in SORTED_COPIES
    ] == base_dirs

    latest = max(
        read_tables(export_dir)["order_status_history"],
        key=lambda row: row["history_id"],
    )
    args = 1, latest["order_id"], date(1960, 1, 1), date(2100, 1, 1)
    baseline, optimized = (
        build_reports(Shop(spark, path), *args) for path in (export_dir, output_dir)
    )
    assert list(map(tuples, optimized)) == list(map(tuples, baseline))
