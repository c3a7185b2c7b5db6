"""Test that batch boundaries, duplicates, restarts and replays do not affect streaming results."""

import os
import random
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stockwright.sources.store import Store
from stockwright.streaming import history, orders, requests
from tests.messy import generate_messy_tables
from tests.sequential import SequentialShop
from tests.tables import (
    NOON,
    build_arrow_table,
    assert_same_rows,
    run_reference_sql,
    tuples,
    write_tables,
)


class FileStreamSource:
    """An input directory that streams one table as a sequence of Parquet files."""

    def __init__(self, input_dir, table, tables):
        self.data_dir = write_tables(input_dir, skip=table, **tables)
        self.table = table
        self.files = Path(input_dir, f"{table}.parquet")
        self.files.mkdir()

    def deliver(self, rows):
        file_index = len(os.listdir(self.files))
        path = self.files / f"part-{file_index}.parquet"
        pq.write_table(build_arrow_table(self.table, rows), path)
        os.utime(path, (NOON.timestamp() + file_index,) * 2)


@pytest.fixture
def run_in_batches(spark, tmp_path, output_dir, monkeypatch):
    """Stream a messy table in three micro-batches, with a crash after the second is published."""

    def run(job, table):
        tables = generate_messy_tables(seed=7)
        rows = build_arrow_table(table, tables[table]).to_pylist()
        random.Random(0).shuffle(rows)
        duplicates = []
        if "request_id" in rows[0]:
            rows.sort(key=lambda row: row["request_id"])
            duplicates = rows[::9]
        batch_size = len(rows) // 3
        source = FileStreamSource(tmp_path / "input", table, tables)
        source.deliver(rows[:batch_size])
        source.deliver(rows[batch_size : 2 * batch_size])

        original_publish = Store.publish

        def publish_and_crash(store, changes, batch=None):
            original_publish(store, changes, batch)
            if batch and batch[1] == 1:
                raise ConnectionError(
                    "made-up failure before the batch is noted as done"
                )

        with monkeypatch.context() as patch:
            patch.setattr(Store, "publish", publish_and_crash)
            with pytest.raises(StreamingQueryException, match="made-up"):
                job(spark, source.data_dir, output_dir, files_per_batch=1)
        source.deliver(rows[2 * batch_size :] + duplicates)
        return job(spark, source.data_dir, output_dir, files_per_batch=1)

    return run


def test_each_order_gets_one_creation_row_with_unique_id(run_in_batches, messy_dir):
    history_df = run_in_batches(orders.stream_order_creations, "shop_orders")
    expected = run_reference_sql("stream_order_creations", messy_dir)
    assert_same_rows(history_df.drop("history_id"), expected)
    assert_same_rows(history_df.select("history_id"), expected)


@pytest.mark.parametrize(
    ("job", "table", "serve"),
    [
        (
            requests.stream_reserve_stock,
            "stock_requests",
            SequentialShop.serve_reservations,
        ),
        (requests.stream_create_orders, "stock_requests", SequentialShop.serve_orders),
        (
            requests.stream_status_updates,
            "status_requests",
            lambda shop: shop.serve_statuses(False),
        ),
    ],
)
def test_requests_are_processed_exactly_once(
    spark, run_in_batches, messy_dir, output_dir, job, table, serve
):
    shop = SequentialShop(messy_dir)
    assert_same_rows(run_in_batches(job, table), serve(shop))
    shop.assert_published(Store(spark, output_dir))


def test_inventory_summary_reflects_reservations(run_in_batches, messy_dir):
    shop, expected = SequentialShop(messy_dir), []
    accepted = [row["product_id"] for row in shop.serve_reservations() if row["ok"]]
    for product_id in shop.products:
        inventory_rows = [
            row for row in shop.stock.values() if row["product_id"] == product_id
        ]
        on_hand = sum(row["quantity_on_hand"] for row in inventory_rows)
        reserved = sum(row["quantity_reserved"] for row in inventory_rows)
        expected.append(
            (
                product_id,
                on_hand,
                reserved,
                on_hand - reserved,
                accepted.count(product_id),
            )
        )
    assert_same_rows(
        run_in_batches(requests.stream_inventory_summary, "stock_requests"), expected
    )


def test_alert_fires_on_event_time_and_is_retracted_by_late_event(
    spark, tmp_path, output_dir
):
    source = FileStreamSource(tmp_path / "input", "order_status_history", {})

    def process_status_change(order_id, old_status, new_status, hours):
        row = {"order_id": order_id, "old_status": old_status, "new_status": new_status}
        source.deliver([row | {"changed_at": NOON + timedelta(hours=hours)}])
        alerts_df = history.stream_unpaid_order_alerts(
            spark, source.data_dir, output_dir
        )
        return tuples(alerts_df, "order_id", "resolved_at")

    assert (
        history.stream_unpaid_order_alerts(spark, source.data_dir, output_dir).count()
        == 0
    )
    assert process_status_change(1, None, "pending", hours=0) == []
    assert process_status_change(2, None, "pending", hours=24) == []
    assert process_status_change(3, "pending", "pending", hours=25) == [(1, None)]
    assert process_status_change(1, "pending", "paid", hours=24) == []
