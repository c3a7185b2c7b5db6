"""Process reservation requests and report on the resulting availability and unmet demand."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import MONEY_SUM
from stockwright.operators import stock
from stockwright.operators.reservations import decide_reservations, reserved_units
from stockwright.operators.web_responses import classify_rejections
from stockwright.plans.tables import build_stock_changes, read_stock_tables
from stockwright.sources.feeds import filter_unprocessed, select_requests_by_kind
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Change, Store, append_rows

DECISIONS_TABLE = "reservation_decisions"


def reserve_stock(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all reservation requests in FIFO order without over-allocating stock.

    Decisions and updated reserved quantities are published together, and already processed
    requests are skipped. Returns all decisions, including those from previous runs.
    """
    store = Store(spark, data_dir, output_dir)
    store.publish(serve_reservations(store, store.read("stock_requests")))
    return read_reservation_results(store)


def serve_reservations(store: Store, stock_requests: DataFrame) -> dict[str, Change]:
    """Build the table changes for unprocessed reservation requests."""
    requests = filter_unprocessed(
        store, DECISIONS_TABLE, select_requests_by_kind(stock_requests, "reserve")
    )
    decisions = materialize(
        decide_reservations(requests, read_stock_tables(store)).drop(
            "price", "available_at_start"
        )
    )
    movements = reserved_units(decisions.where("ok"))
    return {DECISIONS_TABLE: append_rows(decisions)} | build_stock_changes(
        store, movements
    )


def read_reservation_results(store: Store) -> DataFrame:
    return store.read(DECISIONS_TABLE).select(
        "request_id", "ok", "sqlstate", "remaining"
    )


def _dry_run(store: Store) -> DataFrame:
    """Compute decisions for all reservation requests without publishing them."""
    return decide_reservations(
        select_requests_by_kind(store.read("stock_requests"), "reserve"),
        read_stock_tables(store),
    )


def classify_reservation_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message, HTTP status and error code for each rejected reservation request."""
    return classify_rejections(_dry_run(Store(spark, data_dir)))


def availability_between_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time availability for each stock lookup, net of prior accepted reservations.

    Lookups for unknown products or warehouses are excluded.
    """
    store = Store(spark, data_dir)
    feed = store.read("stock_requests")
    lookup_results = stock.look_up(
        select_requests_by_kind(feed, "check"), read_stock_tables(store)
    )
    lookup_results = lookup_results.where(F.col("sqlstate").isNull()).drop(
        "requested_at", "sqlstate", "message"
    )
    return stock.adjust_for_prior_reservations(
        lookup_results, _dry_run(store).where("ok"), feed
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reservations rejected for insufficient stock, with lost revenue at list prices.

    `restock_units` is the extra initial stock a product-warehouse pair would have needed to
    fulfill every request.
    """
    ok, quantity = F.col("ok"), F.col("quantity")
    requested_units = F.col("granted_units") + F.col("refused_units")
    return (
        _dry_run(Store(spark, data_dir))
        .where(ok | (F.col("sqlstate") == errors.INSUFFICIENT_STOCK))
        .groupBy(*STOCK_KEY, "price", "available_at_start")
        .agg(
            F.sum(F.when(ok, quantity).otherwise(0)).alias("granted_units"),
            F.count_if(~ok).alias("refused_requests"),
            F.sum(F.when(~ok, quantity)).alias("refused_units"),
            F.min(F.when(~ok, F.col("request_id"))).alias("first_refused_id"),
        )
        .where(F.col("refused_requests") > 0)
        .withColumn(
            "lost_revenue", (F.col("refused_units") * F.col("price")).cast(MONEY_SUM)
        )
        .withColumn("restock_units", requested_units - F.col("available_at_start"))
        .drop("price", "available_at_start")
    )
