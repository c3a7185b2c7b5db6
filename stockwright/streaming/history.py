"""Tables maintained from the stream of status changes, which may arrive out of order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.statuses import PENDING, stock_movement
from stockwright.functions.times import MICROS_PER_DAY
from stockwright.operators.history import latest_row
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize
from stockwright.sources.store import (
    DELETED_COLUMN,
    Change,
    Store,
    append_rows,
    upsert_rows,
    overwrite_rows,
)
from stockwright.streaming.runner import Stream
from stockwright.streaming.totals import compute_updated_totals

HISTORY_TABLE = "order_status_history"
CURRENT_STATUS_TABLE = "current_order_status"
OPEN_DEMAND_TABLE = "open_demand"
ALERTS_TABLE = "unpaid_order_alerts"
# Alert state: relevant events, orders not known to have been resolved on time, and the watermark.
_PAYMENT_EVENTS_TABLE = "unpaid_order_events"
_WATCHED_ORDERS_TABLE = "unpaid_order_watch"
_WATERMARK_TABLE = "unpaid_order_clock"

_UNITS_BY_MOVEMENT = {
    "reserve": "reserved_units",
    "release": "released_units",
    "ship": "shipped_units",
}


def stream_current_order_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each order's latest status. Late-arriving older rows never overwrite it."""
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, CURRENT_STATUS_TABLE, files_per_batch)
    latest_statuses = (
        stream.read(HISTORY_TABLE)
        .groupBy("order_id")
        .agg(latest_row().alias("last"), F.count("*").alias("history_rows"))
        .select(
            "order_id",
            F.col("last.new_status").alias("status"),
            "last.changed_at",
            "last.history_id",
            "history_rows",
        )
    )
    stream.publish_batches(
        latest_statuses,
        lambda _, batch: {CURRENT_STATUS_TABLE: upsert_rows(batch, ["order_id"])},
        [CURRENT_STATUS_TABLE],
        output_mode="update",
    )
    return store.read(CURRENT_STATUS_TABLE)


def stream_open_demand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track reserved, released, shipped and open units per product and warehouse.

    Each history row's effect depends only on its old and new status, not on arrival order.
    """
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, OPEN_DEMAND_TABLE, files_per_batch)
    moves = (
        stream.read(HISTORY_TABLE)
        .select(
            "order_id", stock_movement("old_status", "new_status").alias("movement")
        )
        .dropna()
    )
    stream.publish_batches(moves, _add_demand, [OPEN_DEMAND_TABLE])
    return store.read(OPEN_DEMAND_TABLE)


def _add_demand(store: Store, moves: DataFrame) -> dict[str, Change]:
    orders = prune_to_range(store.read("shop_orders"), moves, "order_id")
    items = prune_to_range(store.read("order_items"), moves, "order_id")
    movement_counts = moves.groupBy("order_id").agg(
        *(
            F.count_if(F.col("movement") == movement).alias(movement)
            for movement in _UNITS_BY_MOVEMENT
        )
    )
    reserved, released, shipped = map(F.col, _UNITS_BY_MOVEMENT.values())
    unit_sums = (
        F.sum(F.col(movement) * F.col("quantity")).alias(name)
        for movement, name in _UNITS_BY_MOVEMENT.items()
    )
    deltas = (
        join_skewed_to_aggregate(
            items, movement_counts.join(orders, "order_id"), "order_id", "inner"
        )
        .groupBy(STOCK_KEY)
        .agg(*unit_sums)
        .withColumn("open_units", reserved - released - shipped)
    )
    return {
        OPEN_DEMAND_TABLE: upsert_rows(
            compute_updated_totals(store, OPEN_DEMAND_TABLE, deltas, STOCK_KEY),
            STOCK_KEY,
        )
    }


def stream_unpaid_order_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain alerts for orders that were still pending a day after they were placed.

    The watermark is the latest `changed_at` across the stream, so an order triggers an alert even
    without further events of its own. A late event showing on-time resolution retracts the alert.
    """
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, ALERTS_TABLE, files_per_batch)
    owned_tables = [
        ALERTS_TABLE,
        _PAYMENT_EVENTS_TABLE,
        _WATCHED_ORDERS_TABLE,
        _WATERMARK_TABLE,
    ]
    stream.publish_batches(stream.read(HISTORY_TABLE), _update_alerts, owned_tables)
    return store.read(ALERTS_TABLE)


def _update_alerts(store: Store, batch: DataFrame) -> dict[str, Change]:
    is_pending = F.col("new_status") == PENDING
    events = batch.where(~is_pending | F.col("old_status").isNull()).select(
        "order_id", "changed_at", is_pending.alias("is_placed")
    )
    previous_events = prune_to_range(
        store.read_or_empty(_PAYMENT_EVENTS_TABLE, events.schema), batch, "order_id"
    )
    previous_events = previous_events.join(
        events.select("order_id").distinct(), "order_id", "left_semi"
    )
    affected_orders = materialize(
        _payment_deadlines(union_by_name([events, previous_events]))
    )

    event_times = union_by_name(
        [batch, store.read_or_empty(_WATERMARK_TABLE, "changed_at timestamp")]
    )
    watermark = materialize(event_times.agg(F.max("changed_at").alias("changed_at")))
    is_past_deadline = F.col("deadline") < watermark.scalar()
    resolved_on_time = F.coalesce(
        F.col("resolved_at") <= F.col("deadline"), F.lit(False)
    )

    # Orders are watched until they are resolved on time or the watermark passes their deadline.
    watched_orders = store.read_or_empty(_WATCHED_ORDERS_TABLE, affected_orders.schema)
    candidates = union_by_name(
        [
            affected_orders,
            watched_orders.where(is_past_deadline).join(
                affected_orders, "order_id", "left_anti"
            ),
        ]
    )
    alerts = store.read_or_empty(ALERTS_TABLE, affected_orders.schema)
    return {
        _PAYMENT_EVENTS_TABLE: append_rows(events),
        _WATERMARK_TABLE: overwrite_rows(watermark),
        _WATCHED_ORDERS_TABLE: _upsert_or_delete(
            watched_orders, candidates, ~resolved_on_time & ~is_past_deadline
        ),
        ALERTS_TABLE: _upsert_or_delete(
            alerts, candidates, ~resolved_on_time & is_past_deadline
        ),
    }


def _payment_deadlines(events: DataFrame) -> DataFrame:
    """Return when each order was placed as pending, its deadline, and when it first left pending."""
    is_placed = F.col("is_placed")
    changed_at = F.col("changed_at")
    pending_since = F.min(changed_at).alias("pending_since")
    placed_orders = events.where(is_placed).groupBy("order_id").agg(pending_since)
    deadline = F.timestamp_micros(F.unix_micros("pending_since") + MICROS_PER_DAY)
    is_resolution = ~is_placed & (changed_at >= F.col("pending_since"))
    return (
        join_skewed_to_aggregate(events, placed_orders, "order_id", "inner")
        .groupBy("order_id", "pending_since", deadline.alias("deadline"))
        .agg(F.min(F.when(is_resolution, changed_at)).alias("resolved_at"))
    )


def _upsert_or_delete(
    target: DataFrame, orders: DataFrame, condition: Column
) -> Change:
    """Return a change that upserts orders matching `condition` and deletes the rest from `target`."""
    deletes = orders.where(~condition).join(target, "order_id", "left_semi")
    df = union_by_name([orders.where(condition), deletes]).withColumn(
        DELETED_COLUMN, ~condition
    )
    return upsert_rows(df, ["order_id"])
