"""Test that aggregations are partitioned by row count and large tables are not broadcast."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockwright.jobs import JOBS
from stockwright.operators import sales
from stockwright.plans import summaries
from stockwright.session import TASK_ROWS
from stockwright.sources.store import Store, overwrite_rows
from tests.tables import assert_same_rows, run_reference_sql, tuples

LINES, LIMIT = 600, 100
# Synthetic API request for the tests.
REPORT_REQUEST = {
    "http_method": "GET",
    "url_path": "/api/reports/best-selling",
    "url_query": "start=2026-03-01&end=2026-03-31&limit=2",
}


@pytest.fixture
def busy_day(make_store, configure):
    """Return a factory for a store in which every product is sold once on the same day."""
    configure({TASK_ROWS.key: LIMIT})
    order_items = [{"order_id": 1 + n % 20, "product_id": n} for n in range(LINES)]
    orders = [{"status": "paid"}] * 20
    return lambda **tables: make_store(
        shop_orders=orders, order_items=order_items, **tables
    )


def assert_written_by_small_tasks(output_dir, table, expected_count=LINES):
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in Path(output_dir, table).rglob("*.parquet")
    ]
    assert sum(row_counts) == expected_count
    assert max(row_counts) <= 1.5 * LIMIT


def test_daily_sales_limits_task_size(spark, busy_day, output_dir):
    input_dir = busy_day()
    result_df = JOBS["daily_sales"](spark, input_dir, output_dir)
    assert_same_rows(result_df, run_reference_sql("daily_sales", input_dir))
    assert_written_by_small_tasks(output_dir, "daily_sales")


def test_refresh_daily_sales_limits_task_size(spark, busy_day, output_dir):
    requests = [{"order_id": n, "new_status": "cancelled"} for n in range(1, 11)]
    input_dir = busy_day(status_requests=requests)
    result_df = JOBS["refresh_daily_sales"](spark, input_dir, output_dir)
    assert_same_rows(result_df, run_reference_sql("refresh_daily_sales", input_dir))
    assert_written_by_small_tasks(output_dir, "daily_sales", LINES + LINES // 2)


def test_stream_daily_sales_limits_task_size(spark, busy_day, output_dir):
    input_dir = busy_day()
    result_df = JOBS["stream_daily_sales"](spark, input_dir, output_dir)
    assert_same_rows(result_df, run_reference_sql("daily_sales", input_dir))
    assert_written_by_small_tasks(output_dir, "live_daily_sales")


def test_live_store_daily_sales_limits_task_size(spark, busy_day, output_dir):
    JOBS["stream_live_store"](spark, busy_day(), output_dir)
    assert_written_by_small_tasks(output_dir, "daily_sales")


def test_refresh_daily_sales_after_order_items_overwrite(
    spark, busy_day, output_dir, monkeypatch
):
    store = Store(spark, busy_day(), output_dir)
    store.publish(summaries.rebuild_daily_sales_changes(store))
    items_df = store.read("order_items").replace(
        {0: 1, 2: LINES}, subset=["product_id"]
    )
    store.publish({"order_items": overwrite_rows(items_df)})
    reads_daily_sales = []
    original_materialize = summaries.materialize

    def materialize_and_track_reads(df):
        reads_daily_sales.append(
            any("/daily_sales/" in file for file in df.inputFiles())
        )
        return original_materialize(df)

    monkeypatch.setattr(summaries, "materialize", materialize_and_track_reads)
    store.publish(summaries.refresh_daily_sales_changes(store))
    result_df = store.read("daily_sales").select(
        "product_id", "units_sold", "revenue", "order_count"
    )
    assert_same_rows(
        result_df, [(1, 2, 2, 2), *((n, 1, 1, 1) for n in range(3, LINES + 1))]
    )
    assert_written_by_small_tasks(output_dir, "daily_sales", LINES + 4)
    assert sum(reads_daily_sales) == 1


@pytest.fixture
def sums_per_task(monkeypatch):
    """Record the per-partition row counts of the aggregates passed to `top_sellers`."""
    partition_sizes = []
    original_top_sellers = sales.top_sellers

    def record_sizes_and_rank(totals_df, *args):
        with_partition_id_df = totals_df.withColumn("task", F.spark_partition_id())
        partition_sizes.extend(
            size for _, size in tuples(with_partition_id_df.groupBy("task").count())
        )
        return original_top_sellers(totals_df, *args)

    monkeypatch.setattr(sales, "top_sellers", record_sizes_and_rank)
    return partition_sizes


def test_best_seller_requests_limit_task_size(spark, busy_day, sums_per_task):
    result_df = JOBS["answer_best_selling_requests"](
        spark, busy_day(api_requests=[REPORT_REQUEST])
    )
    assert tuples(result_df, "sales_rank", "product_id") == [(1, 0), (2, 1)]
    assert sum(sums_per_task) == LINES and max(sums_per_task) <= 1.5 * LIMIT


def test_replayed_best_seller_requests_limit_task_size(spark, busy_day, sums_per_task):
    result_df = JOBS["replay_api_traffic"](
        spark, busy_day(api_requests=[REPORT_REQUEST])
    )
    assert tuples(result_df, "http_status") == [(200,)]
    assert sum(sums_per_task) == LINES and max(sums_per_task) <= 1.5 * LIMIT


@pytest.fixture
def wide_store(make_store, configure):
    """Return a one-warehouse store factory with products, inventory and customers above `LIMIT` rows."""
    configure({TASK_ROWS.key: LIMIT})
    return lambda **tables: make_store(
        warehouses=[{}],
        products=[{}] * 2 * LIMIT,
        customers=[{}] * 2 * LIMIT,
        inventory=[{"quantity_on_hand": 5, "quantity_reserved": 1}] * 2 * LIMIT,
        shop_orders=[{"status": "paid"}],
        order_items=[{"order_id": 1, "product_id": 1}],
        **tables,
    )


@pytest.fixture
def broadcast_tables(monkeypatch, configure, capsys):
    """Return a function that names the input tables broadcast in the write plans captured so far."""
    configure({"spark.sql.maxMetadataStringLength": 1000})
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)
    scan_pattern = r"BroadcastExchange.*\n(?:.*- (?:Project|Filter) .*\n)*.*FileScan.*/(\w+)\.parquet\]"
    return lambda: set(re.findall(scan_pattern, capsys.readouterr().out))


def test_live_store_does_not_broadcast_large_stock_tables(
    spark, wide_store, broadcast_tables
):
    reserve_request = {
        "kind": "reserve",
        "product_id": 2,
        "warehouse_id": 1,
        "quantity": 3,
    }
    input_dir = wide_store(
        stock_requests=[reserve_request] * 2 * LIMIT,
        status_requests=[{"order_id": 1, "new_status": "shipped"}],
    )
    result_df = JOBS["stream_live_store"](spark, input_dir)
    assert broadcast_tables() & {"inventory", "products", "warehouses"} == {
        "warehouses"
    }
    updated_rows = [(1, 4, 0, 4, 0, 1, 1, 1), (2, 5, 4, 1, 0, 0, 0, 0)]
    unchanged_rows = [(n, 5, 1, 4, 0, 0, 0, 0) for n in range(3, 2 * LIMIT + 1)]
    assert_same_rows(result_df, updated_rows + unchanged_rows)


def test_traffic_replay_does_not_broadcast_large_tables(
    spark, wide_store, broadcast_tables
):
    # Synthetic API requests for this test.
    body = '{"customerId":7,"warehouseId":1,"items":[{"productId":2,"quantity":3}]}'
    order = {"http_method": "POST", "url_path": "/api/orders", "body": body}
    lookup = REPORT_REQUEST | {
        "url_path": "/api/products/2/availability",
        "url_query": "warehouseId=1",
    }
    input_dir = wide_store(api_requests=[order, order, lookup, REPORT_REQUEST])
    result_df = JOBS["replay_api_traffic"](spark, input_dir)
    lookup_tables = {"customers", "inventory", "products", "warehouses"}
    assert broadcast_tables() & lookup_tables == {"warehouses"}
    assert tuples(result_df, "request_id", "http_status") == [
        (1, 201),
        (2, 409),
        (3, 200),
        (4, 200),
    ]
    bodies = dict(tuples(result_df, "request_id", "response"))
    assert '"quantityAvailable":1}' in bodies[3] and '"sku":"SKU-1"' in bodies[4]
