"""Order intake: each order reserves all of its lines atomically, in FIFO order.

The unit of work is a call: (request_id, requested_at, is_order, customer_id, warehouse_id, items,
refusal), with its items sorted by product. A standalone reservation is a single-item call with
`is_order` false, which lets both request types compete for the same stock.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import MONEY, MONEY_LIMIT, line_total
from stockwright.functions.refusals import reject_when
from stockwright.functions.statuses import PENDING
from stockwright.operators import stock
from stockwright.operators.history import creation_rows
from stockwright.operators.identity import get_max_ids
from stockwright.operators.joins import with_join_hint, union_by_name
from stockwright.operators.ordered import with_window_columns, running_sum
from stockwright.operators.payloads import parse_payloads
from stockwright.operators.reservations import invalid_argument_error
from stockwright.operators.settlement import contested, settle
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize

_CALL_COLUMNS = [
    "request_id",
    "requested_at",
    "is_order",
    "customer_id",
    "warehouse_id",
]


class OrderTables(NamedTuple):
    """The three tables that an order is written to, or new rows for them."""

    shop_orders: DataFrame
    order_items: DataFrame
    order_status_history: DataFrame


class IntakeResult(NamedTuple):
    """The result of processing a batch of calls.

    `decisions` has one row per call: its `sqlstate` and `message`, or for an accepted order its
    `order_id` and `total_amount`, or for an accepted reservation the units `remaining`. `lines`
    has the priced lines of accepted calls, each with the remaining stock in `available_after`.
    """

    decisions: DataFrame
    lines: DataFrame
    new_rows: OrderTables


def build_order_calls(requests: DataFrame) -> DataFrame:
    """Build calls from order requests whose lines are JSON strings."""
    return parse_payloads(requests).select(
        "request_id",
        "requested_at",
        F.lit(True).alias("is_order"),
        "customer_id",
        "warehouse_id",
        "items",
        reject_when(
            F.col("problem").isNotNull(), errors.INVALID_ARGUMENT, "%s", "message"
        ).alias("refusal"),
    )


def build_reservation_calls(requests: DataFrame) -> DataFrame:
    """Build calls from single-product reservation requests."""
    rejection = invalid_argument_error()
    return requests.select(
        "request_id",
        "requested_at",
        F.lit(False).alias("is_order"),
        F.lit(None).cast("long").alias("customer_id"),
        "warehouse_id",
        F.when(rejection.isNull(), F.array(F.struct("product_id", "quantity"))).alias(
            "items"
        ),
        rejection.alias("refusal"),
    )


def process_calls(
    calls: DataFrame,
    customers: DataFrame,
    stock_tables: stock.StockTables,
    order_tables: OrderTables,
) -> IntakeResult:
    """Accept or reject distinct calls in request_id order, starting from the stored inventory."""
    lines = validate_lines(calls, customers, stock_tables)
    # Stock only decreases here, so a call with a line exceeding the initial stock skips settlement.
    lines = lines.withColumn("queues", F.col("queues") & F.col("fits_at_start"))
    rejected = settle(
        contested(stock.build_reservation_postings(lines.where("queues")))
    )
    return build_intake_result(lines, rejected, order_tables)


def validate_lines(
    calls: DataFrame, customers: DataFrame, stock_tables: stock.StockTables
) -> DataFrame:
    """Materialize one row per line, with every rejection that does not depend on other calls.

    `refusal` applies to the whole call, which then has one row and no product; `line_refusal`
    applies to the line. `queues` is true if only insufficient stock can still reject the call, and
    `fits_at_start` is true if the stored inventory covers all of its lines.
    """
    known_customers = customers.select(
        "customer_id", F.lit(True).alias("customer_known")
    )
    customer_rejection = reject_when(
        F.col("is_order") & F.col("customer_known").isNull(),
        errors.NOT_FOUND,
        "customer %s does not exist",
        "customer_id",
    )
    items = F.when(F.col("refusal").isNull(), F.col("items"))
    lines = (
        calls.join(with_join_hint(known_customers), "customer_id", "left")
        .withColumn("refusal", F.coalesce("refusal", customer_rejection))
        .select(
            *_CALL_COLUMNS,
            "refusal",
            F.posexplode_outer(items).alias("line_index", "item"),
        )
        .select(
            *_CALL_COLUMNS, "refusal", "line_index", "item.product_id", "item.quantity"
        )
    )
    # All lines of a call come from a single input row, which bounds the window partition size.
    call_window = Window.partitionBy("request_id")
    pricing_rejection = _pricing_refusal(
        F.sum(line_total("price")).over(call_window), F.min("price").over(call_window)
    )
    is_valid = F.bool_and(F.coalesce("refusal", "line_refusal").isNull()).over(
        call_window
    )
    has_stock = F.bool_and(F.col("quantity") <= stock.available_quantity()).over(
        call_window
    )
    return materialize(
        stock.with_stock(lines, stock_tables)
        .withColumn("line_refusal", stock.unsaleable_error())
        .withColumns(
            {
                "queues": is_valid & pricing_rejection.isNull(),
                "fits_at_start": has_stock,
            }
        )
        .drop("product_active", "warehouse_active")
    )


def _pricing_refusal(total: Column, min_price: Column) -> Column:
    """Return a rejection for orders with an overflowing total or a negative price."""
    is_order = F.col("is_order")
    return F.coalesce(
        reject_when(
            is_order & (total >= MONEY_LIMIT),
            errors.OUT_OF_RANGE,
            "numeric field overflow",
        ),
        reject_when(
            is_order & (min_price < 0), errors.CHECK_VIOLATION, "a price is negative"
        ),
    )


def build_intake_result(
    lines: DataFrame,
    rejected: DataFrame,
    order_tables: OrderTables,
    releases: DataFrame | None = None,
) -> IntakeResult:
    """Assign each settled call its rejection reason or its ids, and build the new rows.

    `releases` is a materialized table of (turn, product_id, warehouse_id, released_units) for
    cancellations processed between the calls.
    """
    settled_lines = materialize(_with_available_before(lines, rejected, releases))
    max_order_id, max_item_id, max_history_id = get_max_ids(*order_tables)
    decisions = materialize(_build_decisions(settled_lines, max_order_id))

    accepted_lines = settled_lines.where("accepted").select(
        "request_id",
        "line_index",
        *STOCK_KEY,
        "quantity",
        F.col("price").alias("unit_price"),
        (F.col("available_before") - F.col("quantity")).alias("available_after"),
    )
    orders = decisions.where(F.col("order_id").isNotNull()).withColumns(
        {"status": F.lit(PENDING), "created_at": F.col("requested_at")}
    )
    items = accepted_lines.join(
        orders.select("request_id", "order_id", "lines_before"), "request_id"
    ).withColumn(
        "order_item_id", max_item_id + F.col("lines_before") + F.col("line_index") + 1
    )
    history = creation_rows(orders, F.col("order_id") - max_order_id + max_history_id)
    return IntakeResult(
        decisions.drop("lines_before"),
        accepted_lines,
        OrderTables(orders, items, history),
    )


def _with_available_before(
    lines: DataFrame, rejected: DataFrame, releases: DataFrame | None
) -> DataFrame:
    """Add each line's `accepted` flag and the stock available just before its call."""
    timeline = stock.with_accepted(lines, rejected).withColumn(
        "tie", F.lit(stock.STOCK_TIE)
    )
    size_bound = lines
    if releases is not None:
        release_events = releases.select(
            F.col("turn").alias("request_id"),
            F.lit(stock.STATUS_TIE).alias("tie"),
            *STOCK_KEY,
            (-F.col("released_units")).alias("taken"),
        )
        timeline = union_by_name([timeline, release_events])
        size_bound = union_by_name([lines, releases])
    return (
        stock.with_available_before(
            timeline, ["request_id", "tie"], no_larger_than=size_bound
        )
        .where(F.col("accepted").isNotNull())
        .drop("tie", "taken", "queues", "fits_at_start", *stock.QUANTITY_COLUMNS)
    )


def _build_decisions(settled_lines: DataFrame, max_order_id: int) -> DataFrame:
    """Build one decision per call, reporting the failing line with the lowest product id."""
    line_rejection = F.coalesce(
        "refusal", "line_refusal", stock.insufficient_stock_error()
    )
    failing_index = F.when(
        line_rejection.isNotNull(), F.coalesce("line_index", F.lit(0))
    )
    calls = settled_lines.groupBy(*_CALL_COLUMNS).agg(
        F.min_by(line_rejection, failing_index).alias("refusal"),
        F.sum(line_total("price")).alias("total"),
        F.min("price").alias("lowest_price"),
        F.count("*").alias("line_count"),
        F.min(F.col("available_before") - F.col("quantity")).alias("remaining"),
    )
    rejection = F.coalesce(
        "refusal", _pricing_refusal(F.col("total"), F.col("lowest_price"))
    )
    is_accepted = F.col("refusal").isNull()
    is_created = is_accepted & F.col("is_order")
    return with_window_columns(
        calls.withColumn("refusal", rejection),
        [],
        ["request_id"],
        no_larger_than=settled_lines,
        order_no=running_sum(is_created.cast("int")),
        lines_so_far=running_sum(F.when(is_created, F.col("line_count"))),
    ).select(
        *_CALL_COLUMNS,
        "refusal.*",
        F.when(is_created, F.col("order_no") + max_order_id).alias("order_id"),
        F.when(is_created, F.col("total").cast(MONEY)).alias("total_amount"),
        F.when(is_accepted & ~F.col("is_order"), F.col("remaining")).alias("remaining"),
        (F.col("lines_so_far") - F.col("line_count")).alias("lines_before"),
    )
