"""Inventory changes from shipping or cancelling orders.

Both operations close an open order and reduce the reserved quantity of all its products. They are
rejected if an inventory row would violate 0 <= reserved <= on hand. An order may have multiple
attempts (turn, tie, order_id, warehouse_id, new_status); the first successful one closes it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.refusals import reject_when
from stockwright.functions.statuses import CANCELLED, SHIPPED
from stockwright.operators import stock
from stockwright.operators.joins import (
    join_skewed_to_aggregate,
    with_join_hint,
    union_by_name,
)
from stockwright.operators.settlement import (
    POSTING_COLUMNS,
    TURN_KEY,
    contested,
    settle,
)
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize


def build_stock_requirements(
    attempts: DataFrame, order_items: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Materialize each order's `units` per product, with null inventory quantities if unstocked."""
    orders = attempts.select("order_id", "warehouse_id").distinct()
    return materialize(
        join_skewed_to_aggregate(order_items, orders, "order_id", "inner")
        .groupBy("order_id", *STOCK_KEY)
        .agg(F.sum("quantity").alias("units"))
        .join(with_join_hint(inventory), STOCK_KEY, "left")
    )


def find_unstocked_orders(requirements: DataFrame) -> DataFrame:
    """Return orders that cannot be closed because some of their products have no inventory row."""
    return (
        requirements.groupBy("order_id")
        .agg(
            F.count_if(F.col("quantity_on_hand").isNull()).alias("unstocked_lines"),
            F.count("*").alias("line_count"),
        )
        .where(F.col("unstocked_lines") > 0)
    )


def _exclude_unstocked_orders(df: DataFrame, requirements: DataFrame) -> DataFrame:
    return df.join(
        requirements.where(F.col("quantity_on_hand").isNull()), "order_id", "left_anti"
    )


def build_worst_case_postings(requirements: DataFrame) -> DataFrame:
    """Return the worst-case change to each account from closing each order.

    An order closes at most once, so `contested` can use these rows to identify at-risk accounts
    before the join to attempts fans them out.
    """
    units = F.col("units")
    accounts = [
        (stock.RESERVED_UNITS, -units, F.col("quantity_reserved")),
        (stock.AVAILABLE_UNITS, F.least(units, F.lit(0)), stock.available_quantity()),
    ]
    changes = (
        F.struct(
            F.lit(measure).alias("measure"),
            change.alias("change"),
            balance.alias("balance"),
        )
        for measure, change, balance in accounts
    )
    # A balance that starts non-negative stays non-negative, in which case only debits can fail.
    can_fail = (F.col("change") < 0) | (F.col("balance") < 0)
    return (
        _exclude_unstocked_orders(requirements, requirements)
        .select(
            "order_id",
            "units",
            "warehouse_id",
            F.col("product_id").alias("subject_id"),
            F.inline(F.array(*changes)),
        )
        .withColumn("checked", can_fail)
    )


def build_attempt_postings(
    attempts: DataFrame, at_risk_postings: DataFrame
) -> DataFrame:
    """Build each attempt's postings from the materialized at-risk rows of `build_worst_case_postings`."""
    change = (
        F.when(F.col("measure") == stock.RESERVED_UNITS, -F.col("units"))
        .when(F.col("new_status") == CANCELLED, F.col("units"))
        .otherwise(0)
    )
    stock_postings = attempts.join(
        at_risk_postings, ["order_id", "warehouse_id"]
    ).withColumn("change", change)
    # Each attempt also debits a per-order account with a balance of 1, so the order closes at most once.
    close_limit_postings = attempts.join(
        at_risk_postings, "order_id", "left_semi"
    ).withColumns(
        {
            "subject_id": F.col("order_id"),
            "measure": F.lit(stock.CLOSINGS_LEFT),
            "change": F.lit(-1),
            "balance": F.lit(1),
            "checked": F.lit(True),
        }
    )
    return union_by_name(
        [
            stock_postings.select(POSTING_COLUMNS),
            close_limit_postings.select(POSTING_COLUMNS),
        ]
    )


def get_first_attempts(attempts: DataFrame) -> DataFrame:
    """Materialize the first attempt for each order."""
    first_attempt = F.min(F.struct(*TURN_KEY, "new_status")).alias("first")
    return materialize(
        attempts.groupBy("order_id").agg(first_attempt).select("order_id", "first.*")
    )


def get_first_successful_attempts(
    attempts: DataFrame, requirements: DataFrame, rejected_turns: DataFrame
) -> DataFrame:
    """Return the attempt that closed each order, given the turns rejected during settlement."""
    return get_first_attempts(
        _exclude_unstocked_orders(attempts, requirements).join(
            rejected_turns, TURN_KEY, "left_anti"
        )
    )


def close_orders(attempts: DataFrame, requirements: DataFrame) -> DataFrame:
    """Settle the attempts and return the first successful one for each order.

    `attempts` must be materialized and contend for stock only with each other.
    """
    at_risk_postings = materialize(contested(build_worst_case_postings(requirements)))
    return get_first_successful_attempts(
        attempts,
        requirements,
        settle(build_attempt_postings(attempts, at_risk_postings)),
    )


def aggregate_stock_movements(
    closed_orders: DataFrame, requirements: DataFrame
) -> DataFrame:
    """Return `released_units` and `shipped_units` per closed order and product."""
    unit_columns = {
        name: F.when(F.col("new_status") == status, F.col("units")).otherwise(0)
        for name, status in [("released_units", CANCELLED), ("shipped_units", SHIPPED)]
    }
    movements = requirements.join(closed_orders, "order_id").withColumns(unit_columns)
    return movements.select("order_id", "turn", *STOCK_KEY, *unit_columns)


def closing_rejection(has_failed: Column) -> Column:
    """Return the rejection reason for failed attempts, on rows left-joined to `find_unstocked_orders`."""
    return F.coalesce(
        reject_when(
            has_failed & F.col("unstocked_lines").isNotNull(),
            errors.DATA_EXCEPTION,
            "order %s: %s of %s lines have no inventory row in warehouse %s",
            "order_id",
            "unstocked_lines",
            "line_count",
            "warehouse_id",
        ),
        reject_when(
            has_failed,
            errors.CHECK_VIOLATION,
            "order %s: reserved stock in warehouse %s would be negative or exceed stock on hand",
            "order_id",
            "warehouse_id",
        ),
    )
