"""Process status requests against the order lifecycle, in request_id order.

The lifecycle is acyclic, so an order reaches each status at most once, through the first request
for which the transition is valid. These milestones are minimum request ids per order. They are
computed by aggregation, however many requests an order has, and each request's outcome is then
derived by comparing its id with them.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions import statuses
from stockwright.functions.refusals import any_null, reject_when
from stockwright.functions.statuses import CANCELLED, DELIVERED, PAID, PENDING, SHIPPED
from stockwright.operators import closings
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.stock import STATUS_TIE
from stockwright.sources.scratch import materialize

_STATUSES_LATEST_FIRST = (DELIVERED, SHIPPED, CANCELLED, PAID)


class StatusUpdates(NamedTuple):
    """One decision per request, and the stock movements of the orders that were closed."""

    decisions: DataFrame
    movements: DataFrame


def decide_statuses(
    requests: DataFrame, orders: DataFrame, order_items: DataFrame, inventory: DataFrame
) -> StatusUpdates:
    """Process distinct requests (request_id, requested_at, order_id, new_status), moving stock."""
    validated = validate_requests(requests, orders)
    attempts = materialize(closing_attempts(validated))
    requirements = closings.build_stock_requirements(attempts, order_items, inventory)
    return build_status_updates(
        validated, closings.close_orders(attempts, requirements), requirements
    )


def decide_statuses_without_stock(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Return decisions as `decide_statuses` does, applying lifecycle rules but no stock checks."""
    validated = validate_requests(requests, orders)
    closed_orders = closings.get_first_attempts(closing_attempts(validated))
    return _build_decisions(_with_status_before(validated, closed_orders))


def validate_requests(requests: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate and materialize requests, adding the order's `stored_status` and any `refusal`.

    An order with a `placed_at_turn` is visible only to requests with a larger id.
    """
    rejection = F.coalesce(
        reject_when(
            any_null("order_id", "new_status"),
            errors.INVALID_ARGUMENT,
            "order id and status must not be NULL",
        ),
        reject_when(
            ~statuses.status_in("new_status", statuses.STATUSES),
            errors.INVALID_ARGUMENT,
            'unknown order status "%s"',
            "new_status",
        ),
        reject_when(
            F.col("stored_status").isNull(),
            errors.NOT_FOUND,
            "order %s does not exist",
            "order_id",
        ),
    )
    placed_at_turn = (
        F.col("placed_at_turn") if "placed_at_turn" in orders.columns else F.lit(None)
    )
    visible_status = F.when(
        placed_at_turn.isNull() | (placed_at_turn < F.col("request_id")),
        F.col("status"),
    )
    joined = requests.join(orders, "order_id", "left")
    joined = joined.select(
        *requests.columns, "warehouse_id", visible_status.alias("stored_status")
    )
    return materialize(joined.withColumn("refusal", rejection))


def closing_attempts(validated: DataFrame) -> DataFrame:
    """Return the requests that would ship or cancel their order if it were still open."""
    is_closing = statuses.is_open("stored_status") & F.col("new_status").isin(
        SHIPPED, CANCELLED
    )
    is_paid = (F.col("stored_status") == PAID) | (F.col("turn") < F.col("request_id"))
    return (
        join_skewed_to_aggregate(
            validated.where(is_closing),
            _first_payment_requests(validated).drop("new_status"),
            "order_id",
        )
        .where((F.col("new_status") == CANCELLED) | is_paid)
        .select(
            F.col("request_id").alias("turn"),
            F.lit(STATUS_TIE).cast("long").alias("tie"),
            "order_id",
            "warehouse_id",
            "new_status",
        )
    )


def build_status_updates(
    validated: DataFrame, closed_orders: DataFrame, requirements: DataFrame
) -> StatusUpdates:
    """Build the decisions and stock movements, given the attempt that closed each order."""
    is_failed_attempt = (
        F.col("new_status").isin(SHIPPED, CANCELLED)
        & (F.col("new_status") != F.col("status_before"))
        & ~F.col("request_id").eqNullSafe(
            F.coalesce(f"{SHIPPED}_at", f"{CANCELLED}_at")
        )
    )
    evaluated = join_skewed_to_aggregate(
        _with_status_before(validated, closed_orders),
        closings.find_unstocked_orders(requirements),
        "order_id",
    ).withColumn(
        "refusal", F.coalesce("refusal", closings.closing_rejection(is_failed_attempt))
    )
    return StatusUpdates(
        _build_decisions(evaluated),
        closings.aggregate_stock_movements(closed_orders, requirements),
    )


def _first_request_per_order(requests: DataFrame) -> DataFrame:
    return requests.groupBy("order_id", "new_status").agg(
        F.min("request_id").alias("turn")
    )


def _first_payment_requests(validated: DataFrame) -> DataFrame:
    return _first_request_per_order(
        validated.where(
            (F.col("stored_status") == PENDING) & (F.col("new_status") == PAID)
        )
    )


def _with_status_before(validated: DataFrame, closed_orders: DataFrame) -> DataFrame:
    """Add `status_before` and the request id that set each status; reject invalid transitions."""
    shipments = closed_orders.where(F.col("new_status") == SHIPPED).select(
        "order_id", "turn"
    )
    deliveries = _first_request_per_order(
        validated.where(F.col("new_status") == DELIVERED)
        .join(shipments, "order_id", "left")
        .where(
            (F.col("stored_status") == SHIPPED) | (F.col("turn") < F.col("request_id"))
        )
    )
    milestone_exprs = (
        F.min(F.when(F.col("new_status") == status, F.col("turn"))).alias(
            f"{status}_at"
        )
        for status in _STATUSES_LATEST_FIRST
    )
    milestones = (
        union_by_name([_first_payment_requests(validated), closed_orders, deliveries])
        .groupBy("order_id")
        .agg(*milestone_exprs)
    )

    prior_statuses = (
        F.when(F.col(f"{status}_at") < F.col("request_id"), status)
        for status in _STATUSES_LATEST_FIRST
    )
    transition_rejection = reject_when(
        (F.col("status_before") != F.col("new_status"))
        & ~statuses.is_valid_transition("status_before", "new_status"),
        errors.INVALID_TRANSITION,
        "order %s cannot change from %s to %s",
        "order_id",
        "status_before",
        "new_status",
    )
    return (
        join_skewed_to_aggregate(validated, milestones, "order_id")
        .withColumn("status_before", F.coalesce(*prior_statuses, "stored_status"))
        .withColumn("refusal", F.coalesce("refusal", transition_rejection))
    )


def _build_decisions(evaluated: DataFrame) -> DataFrame:
    is_accepted = F.col("refusal").isNull()
    outcome = (
        F.when(~is_accepted, "refused")
        .when(F.col("status_before") == F.col("new_status"), "unchanged")
        .otherwise("changed")
    )
    return materialize(
        evaluated.select(
            "request_id",
            "requested_at",
            "order_id",
            "new_status",
            outcome.alias("outcome"),
            "refusal.*",
            F.when(is_accepted, F.col("status_before")).alias("previous_status"),
        )
    )


def get_effective_changes(decisions: DataFrame) -> DataFrame:
    """Return (request_id, order_id, old_status, new_status, changed_at) for each status change."""
    return decisions.where(F.col("outcome") == "changed").select(
        "request_id",
        "order_id",
        F.col("previous_status").alias("old_status"),
        "new_status",
        F.col("requested_at").alias("changed_at"),
    )
