"""Process reservations, orders and status changes as a single ordered sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators import history
from stockwright.operators.joins import union_by_name
from stockwright.operators.lifecycle import StatusUpdates, get_effective_changes
from stockwright.operators.mixed import decide_mixed_requests
from stockwright.operators.order_intake import (
    IntakeResult,
    OrderTables,
    build_order_calls,
    build_reservation_calls,
)
from stockwright.operators.reservations import reserved_units
from stockwright.plans.tables import (
    read_order_tables,
    build_stock_changes,
    read_stock_tables,
)
from stockwright.sources.feeds import filter_unprocessed, select_requests_by_kind
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Change, Store, append_rows, upsert_rows

DECISIONS_TABLE = "request_decisions"
_REQUEST_KEY = ["request_id", "kind"]


def replay_mixed_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process reservations, orders and status changes in one sequence against shared inventory.

    Stock released by a cancellation is available to later requests. All tables are published
    together with the decisions, and already processed requests are skipped. Returns all decisions,
    including those from previous runs.
    """
    store = Store(spark, data_dir, output_dir)
    store.publish(
        process_mixed_requests(
            store, *store.read_all("stock_requests", "status_requests")
        )
    )
    return store.read(DECISIONS_TABLE).drop("message")


def process_mixed_requests(
    store: Store,
    stock_requests: DataFrame,
    status_requests: DataFrame,
    sees_new_orders: bool = False,
) -> dict[str, Change]:
    """Build the table changes for the unprocessed requests in both feeds."""
    stock_requests = filter_unprocessed(
        store, DECISIONS_TABLE, stock_requests, _REQUEST_KEY
    )
    calls = [
        build_order_calls(select_requests_by_kind(stock_requests, "order")),
        build_reservation_calls(select_requests_by_kind(stock_requests, "reserve")),
    ]
    status_requests = status_requests.withColumn("kind", F.lit("status"))
    status_requests = filter_unprocessed(
        store, DECISIONS_TABLE, status_requests, _REQUEST_KEY
    ).distinct()

    order_tables = read_order_tables(store)
    customers = store.read("customers")
    intake, updates = decide_mixed_requests(
        union_by_name(calls),
        status_requests,
        customers,
        read_stock_tables(store),
        order_tables,
        sees_new_orders,
    )
    return (
        {DECISIONS_TABLE: append_rows(_union_decisions(intake, updates))}
        | _order_changes(order_tables, intake, updates)
        | build_stock_changes(
            store, union_by_name([reserved_units(intake.lines), updates.movements])
        )
    )


def _union_decisions(intake: IntakeResult, updates: StatusUpdates) -> DataFrame:
    call_kind = F.when(F.col("is_order"), "order").otherwise("reserve")
    decisions = [
        intake.decisions.withColumn("kind", call_kind),
        updates.decisions.withColumn("kind", F.lit("status")),
    ]
    ok = F.col("sqlstate").isNull().alias("ok")
    return union_by_name(decisions).select(
        "kind", "request_id", ok, "sqlstate", "message"
    )


def _order_changes(
    order_tables: OrderTables, intake: IntakeResult, updates: StatusUpdates
) -> dict[str, Change]:
    """Build the table changes for new and updated orders, with history ids in processing order."""
    new_rows = intake.new_rows
    creation_history = new_rows.order_status_history.drop("history_id").join(
        new_rows.shop_orders.select("order_id", "request_id"), "order_id"
    )
    new_history = materialize(
        history.with_history_ids(
            union_by_name([creation_history, get_effective_changes(updates.decisions)]),
            order_tables.order_status_history,
            ["request_id", "order_id"],
            no_larger_than=union_by_name([intake.decisions, updates.decisions]),
        )
    )
    orders = history.get_changed_orders(
        union_by_name([order_tables.shop_orders, new_rows.shop_orders]), new_history
    )
    return {
        "shop_orders": upsert_rows(orders, ["order_id"], sets=["status"]),
        "order_items": append_rows(new_rows.order_items),
        "order_status_history": append_rows(new_history),
    }
