"""Process order requests whose line items arrive as a JSON payload."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import MONEY, line_total
from stockwright.operators import order_intake
from stockwright.operators.payloads import parse_payloads
from stockwright.operators.web_responses import classify_rejections
from stockwright.plans.tables import build_intake_changes, run_intake
from stockwright.sources.feeds import filter_unprocessed, select_requests_by_kind
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Change, Store, append_rows, overwrite_rows

DECISIONS_TABLE = "order_decisions"


def validate_order_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report the first validation error in each order's JSON payload, without checking stock.

    Invalid requests are published in full to `order_payload_quarantine`.
    """
    store = Store(spark, data_dir, output_dir)
    requests = select_requests_by_kind(store.read("stock_requests"), "order")
    parsed_requests = materialize(parse_payloads(requests).drop("items"))
    invalid_requests = parsed_requests.where(F.col("problem").isNotNull())
    invalid_requests = invalid_requests.withColumn(
        "sqlstate", F.lit(errors.INVALID_ARGUMENT)
    )
    store.publish({"order_payload_quarantine": overwrite_rows(invalid_requests)})
    return parsed_requests.select("request_id", "problem", "line_no", "product_id")


def create_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create pending orders from requests, reserving stock for all of an order's lines or none.

    Orders, lines at current prices, creation history, reservations and decisions are published
    together, and already processed requests are skipped. Returns all decisions, including those
    from previous runs.
    """
    store = Store(spark, data_dir, output_dir)
    store.publish(serve_orders(store, store.read("stock_requests")))
    return read_order_results(store)


def serve_orders(store: Store, stock_requests: DataFrame) -> dict[str, Change]:
    """Build the table changes for unprocessed order requests."""
    intake = _run_order_intake(
        store,
        filter_unprocessed(
            store, DECISIONS_TABLE, select_requests_by_kind(stock_requests, "order")
        ),
    )
    decisions = intake.decisions.drop("is_order", "remaining")
    return {DECISIONS_TABLE: append_rows(decisions)} | build_intake_changes(
        store, intake
    )


def read_order_results(store: Store) -> DataFrame:
    return store.read(DECISIONS_TABLE).select(
        "request_id", "sqlstate", "order_id", "total_amount"
    )


def _run_order_intake(store: Store, requests: DataFrame) -> order_intake.IntakeResult:
    return run_intake(store, order_intake.build_order_calls(requests))


def classify_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message, HTTP status and error code for each rejected order request."""
    store = Store(spark, data_dir)
    intake = _run_order_intake(
        store, select_requests_by_kind(store.read("stock_requests"), "order")
    )
    return classify_rejections(intake.decisions)


def created_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the priced lines order intake would write, with the stock available after each."""
    store = Store(spark, data_dir)
    intake = _run_order_intake(
        store, select_requests_by_kind(store.read("stock_requests"), "order")
    )
    return intake.new_rows.order_items.select(
        "request_id",
        "product_id",
        "order_id",
        "order_item_id",
        "warehouse_id",
        "quantity",
        "unit_price",
        line_total().cast(MONEY).alias("line_total"),
        "available_after",
    )
