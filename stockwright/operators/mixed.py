"""Process reservations, new orders and status changes in one sequence against shared inventory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators import closings, lifecycle, order_intake, stock
from stockwright.operators.joins import with_join_hint, union_by_name
from stockwright.operators.settlement import TURN_KEY, contested, settle
from stockwright.sources.scratch import materialize, row_count

Outcome = tuple[order_intake.IntakeResult, lifecycle.StatusUpdates]


def decide_mixed_requests(
    calls: DataFrame,
    status_requests: DataFrame,
    customers: DataFrame,
    stock_tables: stock.StockTables,
    order_tables: order_intake.OrderTables,
    include_new_orders: bool = False,
) -> Outcome:
    """Process both request types by request_id, so a cancellation frees stock for later calls only.

    Status requests go first on equal ids. They can reference orders in `order_tables` and, if
    `include_new_orders`, those created by earlier calls. A call's order id depends on the requests
    before it, so ids are resolved by fixed-point iteration. Each iteration is correct up to a later
    request than the previous one, and one is enough unless a request references a new order.
    """
    lines = order_intake.validate_lines(calls, customers, stock_tables)
    assumed_orders = order_tables.shop_orders.limit(0).withColumn(
        "placed_at_turn", F.lit(None).cast("long")
    )
    items = order_tables.order_items
    while True:
        orders = union_by_name([order_tables.shop_orders, assumed_orders])
        intake, updates = _decide(
            lines, status_requests, orders, items, stock_tables.inventory, order_tables
        )
        if not include_new_orders:
            return intake, updates
        new_orders = intake.new_rows.shop_orders.withColumnRenamed(
            "request_id", "placed_at_turn"
        )
        latest_requests = status_requests.groupBy("order_id").agg(
            F.max("request_id").alias("asked")
        )
        referenced_orders = new_orders.join(latest_requests, "order_id").where(
            "placed_at_turn < asked"
        )
        previous_orders = assumed_orders
        assumed_orders = materialize(referenced_orders.select(assumed_orders.columns))
        if (
            row_count(assumed_orders) == row_count(previous_orders)
            and assumed_orders.exceptAll(previous_orders).isEmpty()
        ):
            return intake, updates
        items = order_tables.order_items.union(
            intake.new_rows.order_items.select(order_tables.order_items.columns)
        )


def _decide(
    lines: DataFrame,
    status_requests: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    inventory: DataFrame,
    order_tables: order_intake.OrderTables,
) -> Outcome:
    validated = lifecycle.validate_requests(status_requests, orders)
    attempts = materialize(lifecycle.closing_attempts(validated))
    requirements = closings.build_stock_requirements(attempts, items, inventory)

    postings = [
        stock.build_reservation_postings(lines.where("queues"), stock.AVAILABLE_UNITS),
        stock.build_reservation_postings(lines.where("queues"), stock.RESERVED_UNITS),
        closings.build_worst_case_postings(requirements),
    ]
    contested_postings = materialize(contested(union_by_name(postings)))
    is_closing = F.col("order_id").isNotNull()
    closing_postings = closings.build_attempt_postings(
        attempts, contested_postings.where(is_closing).drop(*TURN_KEY)
    )
    rejected = with_join_hint(
        materialize(
            settle(
                union_by_name([contested_postings.where(~is_closing), closing_postings])
            )
        )
    )

    updates = lifecycle.build_status_updates(
        validated,
        closings.get_first_successful_attempts(attempts, requirements, rejected),
        requirements,
    )
    movements = materialize(updates.movements)
    intake = order_intake.build_intake_result(
        lines, rejected, order_tables, releases=movements
    )
    return intake, updates._replace(movements=movements)
