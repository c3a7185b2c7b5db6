"""Streaming request processing.

Each micro-batch runs the same logic as a full feed, against the state left by previous batches.
Files must arrive in request_id order to match the result of a single large batch. Requests are
deduplicated across all batches, and late requests are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators import lifecycle
from stockwright.plans import summaries
from stockwright.plans.serving import orders, reservations, statuses
from stockwright.plans.tables import status_changes_from_decisions
from stockwright.sources.feeds import filter_unprocessed, prune_to_range
from stockwright.sources.store import Change, Store, append_rows
from stockwright.streaming.runner import Stream

INVENTORY_SUMMARY = "inventory_summary"


def stream_reserve_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Process incoming reservations, publishing each batch's decisions and inventory atomically."""
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, "reservations", files_per_batch)
    stream.publish_batches(
        stream.read("stock_requests"), reservations.serve_reservations
    )
    return reservations.read_reservation_results(store)


def stream_create_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Create orders from incoming requests, carrying ids and stock levels across batches."""
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, "orders", files_per_batch)
    stream.publish_batches(stream.read("stock_requests"), orders.serve_orders)
    return orders.read_order_results(store)


def stream_status_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Validate incoming status requests against the order lifecycle, ignoring stock.

    Each batch publishes the new order statuses, a history row per actual change, and all decisions.
    """
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, "statuses", files_per_batch)
    stream.publish_batches(stream.read("status_requests"), _process_status_requests)
    return statuses.read_status_results(store)


def _process_status_requests(store: Store, batch: DataFrame) -> dict[str, Change]:
    requests = filter_unprocessed(store, statuses.DECISIONS, batch).distinct()
    pruned_orders = prune_to_range(store.read("shop_orders"), batch, "order_id")
    decisions = lifecycle.decide_statuses_without_stock(requests, pruned_orders)
    return {statuses.DECISIONS: append_rows(decisions)} | status_changes_from_decisions(
        store, decisions, pruned_orders
    )


def stream_inventory_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each product's total stock as reservations arrive.

    After the initial build, the summary is updated incrementally: a product is rewritten only if a
    batch or another job changed its stock or decisions.
    """
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, INVENTORY_SUMMARY, files_per_batch)
    requests = stream.read("stock_requests")
    stream.publish_batches(
        requests, reservations.serve_reservations, follow_up=_build_inventory_summary
    )
    return summaries.listed_products(store, INVENTORY_SUMMARY)


def _build_inventory_summary(store: Store) -> dict[str, Change]:
    decision_measures = {
        reservations.DECISIONS_TABLE: {"accepted_requests": F.col("ok").cast("int")}
    }
    return summaries.refresh_product_totals(
        store, INVENTORY_SUMMARY, summaries.stock_measures() | decision_measures
    )
