"""Build and query order status history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.statuses import STATUSES, status_in
from stockwright.operators.identity import get_max_ids
from stockwright.operators.ordered import with_window_columns, position, lag

# Rows can arrive late or share a timestamp, so sort by time and break ties by id.
HISTORY_SORT_KEYS = ["changed_at", "history_id"]


def latest_row(condition: Column | None = None) -> Column:
    """Aggregate to the latest (changed_at, history_id, new_status) that matches `condition`."""
    row = F.struct(*HISTORY_SORT_KEYS, "new_status")
    return F.max(row if condition is None else F.when(condition, row))


def with_previous_status(
    history: DataFrame, output_column: str = "status_before"
) -> DataFrame:
    """Add the new_status of the order's previous row, which may differ from this row's old_status."""
    return with_window_columns(
        history, ["order_id"], HISTORY_SORT_KEYS, **{output_column: lag("new_status")}
    )


def creation_rows(orders: DataFrame, history_id: Column) -> DataFrame:
    """Build the history row that records each order's initial status at its creation time."""
    return orders.select(
        history_id.alias("history_id"),
        "order_id",
        F.lit(None).cast("string").alias("old_status"),
        F.col("status").alias("new_status"),
        F.col("created_at").alias("changed_at"),
    )


def with_history_ids(
    changes: DataFrame,
    history: DataFrame,
    order_by: Sequence[str],
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Assign ids to materialized `changes` by `order_by`, after the maximum id in `history`."""
    (max_id,) = get_max_ids(history)
    numbered = with_window_columns(
        changes, [], order_by, no_larger_than=no_larger_than, history_id=position()
    )
    return numbered.withColumn("history_id", F.col("history_id") + max_id)


def extract_direct_changes(edits: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the status changes from edits that bypass the lifecycle, applied in request_id order.

    `edits` is deduplicated. No-ops and edits with an unknown order or invalid status are dropped.
    """
    valid_edits = (
        edits.where(status_in("new_status", STATUSES))
        .distinct()
        .join(orders.select("order_id", "status"), "order_id")
    )
    edits_with_previous = with_window_columns(
        valid_edits,
        ["order_id"],
        ["request_id"],
        no_larger_than=edits,
        last_edit=lag("new_status"),
    )
    return edits_with_previous.select(
        "request_id",
        "order_id",
        F.coalesce("last_edit", "status").alias("old_status"),
        "new_status",
        F.col("requested_at").alias("changed_at"),
    ).where(F.col("old_status") != F.col("new_status"))


def get_changed_orders(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders in `changes`, each with the new_status of its highest history_id."""
    latest_statuses = changes.groupBy("order_id").agg(
        F.max_by("new_status", "history_id").alias("status")
    )
    return orders.drop("status").join(latest_statuses, "order_id")
