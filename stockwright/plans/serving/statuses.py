"""Update order statuses through requests, direct edits or expiry of unpaid orders."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.statuses import CANCELLED, PENDING
from stockwright.functions.times import AS_OF, timestamp_literal
from stockwright.operators import closings, history, lifecycle, stock
from stockwright.operators.web_responses import classify_rejections
from stockwright.plans.tables import (
    status_changes_from_decisions,
    build_status_changes,
    build_stock_changes,
)
from stockwright.sources.feeds import filter_unprocessed
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Change, Store, append_rows

DECISIONS = "status_decisions"
APPLIED_EDITS_TABLE = "direct_status_edits"


def update_order_statuses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply order status transitions: cancelling releases stock and shipping deducts it.

    Requesting the current status is a no-op, so retries are safe. Orders, inventory, history and
    decisions are published together, and already processed requests are skipped. Returns all
    decisions, including those from previous runs.
    """
    store = Store(spark, data_dir, output_dir)
    store.publish(serve_statuses(store, store.read("status_requests")))
    return read_status_results(store)


def serve_statuses(store: Store, status_requests: DataFrame) -> dict[str, Change]:
    """Build the table changes for unprocessed status requests."""
    updates = _decide(store, filter_unprocessed(store, DECISIONS, status_requests))
    return (
        {DECISIONS: append_rows(updates.decisions)}
        | status_changes_from_decisions(store, updates.decisions)
        | build_stock_changes(store, updates.movements)
    )


def read_status_results(store: Store) -> DataFrame:
    return store.read(DECISIONS).select(
        "request_id", "order_id", "outcome", "sqlstate", "previous_status"
    )


def _decide(store: Store, requests: DataFrame) -> lifecycle.StatusUpdates:
    tables = store.read_all("shop_orders", "order_items", "inventory")
    return lifecycle.decide_statuses(requests.distinct(), *tables)


def inventory_after_status_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the inventory after all status requests, with the units released and shipped."""
    store = Store(spark, data_dir)
    movements = _decide(store, store.read("status_requests")).movements
    return stock.apply_stock_movements(
        store.read("inventory"), movements, "left"
    ).select(
        *STOCK_KEY,
        "released_units",
        "shipped_units",
        *stock.QUANTITY_COLUMNS,
        stock.available_quantity()
    )


def classify_status_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message, HTTP status and error code for each rejected status request."""
    store = Store(spark, data_dir)
    return classify_rejections(_decide(store, store.read("status_requests")).decisions)


def record_direct_status_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply status requests as direct edits, bypassing lifecycle rules and stock updates.

    Only edits that change the status are recorded in the history and returned. Edits applied by a
    previous run are skipped.
    """
    store = Store(spark, data_dir, output_dir)
    feed, orders, existing_history = store.read_all(
        "status_requests", "shop_orders", "order_status_history"
    )
    edits = filter_unprocessed(store, APPLIED_EDITS_TABLE, feed)
    changes = history.extract_direct_changes(edits, orders)
    changes = materialize(
        history.with_history_ids(
            changes, existing_history, ["request_id"], no_larger_than=feed
        )
    )
    applied_edits = {
        APPLIED_EDITS_TABLE: append_rows(edits.select("request_id").distinct())
    }
    store.publish(build_status_changes(store, changes) | applied_edits)
    return changes.select("request_id", *existing_history.columns)


def expire_pending_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    days: int = 14,
) -> DataFrame:
    """Cancel orders left unpaid for more than `days`, oldest first, and release their stock.

    An order whose stock cannot be released stays pending and has a `sqlstate` in the result.
    """
    store = Store(spark, data_dir, output_dir)
    orders, items, inventory, existing_history = store.read_all(
        "shop_orders", "order_items", "inventory", "order_status_history"
    )
    is_expired = F.col("created_at") < timestamp_literal(as_of - timedelta(days))
    attempts = orders.where((F.col("status") == PENDING) & is_expired).select(
        F.unix_micros("created_at").alias("turn"),
        F.col("order_id").alias("tie"),
        "order_id",
        "warehouse_id",
        F.lit(CANCELLED).alias("new_status"),
    )
    requirements = closings.build_stock_requirements(attempts, items, inventory)
    cancelled = closings.close_orders(attempts, requirements)
    movements = closings.aggregate_stock_movements(cancelled, requirements)

    changes = history.with_history_ids(
        cancelled, existing_history, ["turn", "tie"]
    ).withColumns(
        {"old_status": F.lit(PENDING), "changed_at": timestamp_literal(as_of)}
    )
    store.publish(
        build_status_changes(store, changes) | build_stock_changes(store, movements)
    )

    released = movements.groupBy("order_id").agg(
        F.sum("released_units").alias("released_units")
    )
    rejection = closings.closing_rejection(F.col("new_status").isNull())
    return (
        attempts.select("order_id", "warehouse_id")
        .join(cancelled, "order_id", "left")
        .join(closings.find_unstocked_orders(requirements), "order_id", "left")
        .join(released, "order_id", "left")
        .fillna(0, ["released_units"])
        .select(
            "order_id",
            "warehouse_id",
            rejection["sqlstate"].alias("sqlstate"),
            "released_units",
        )
    )
