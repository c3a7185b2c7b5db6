"""Reports that replay the status history of orders."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions import statuses
from stockwright.functions.money import MONEY_SUM
from stockwright.functions.statuses import CANCELLED, PAID, PENDING, status_in
from stockwright.functions.times import (
    MICROS_PER_SECOND,
    floor_div,
    timestamp_literal,
    utc_date,
    utc_month,
)
from stockwright.operators.history import (
    HISTORY_SORT_KEYS,
    latest_row,
    with_previous_status,
)
from stockwright.operators.joins import join_skewed_to_aggregate
from stockwright.operators.ordered import (
    lead,
    with_window_columns,
    position,
    running_sum,
    exact_quantiles,
)
from stockwright.operators.sales import units_per_product
from stockwright.plans.report_store import read_history_by_order
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store

HISTORY_TABLE = "order_status_history"


def order_history(
    spark: SparkSession, data_dir: str, order_id: int | None = None
) -> DataFrame:
    """List status changes for one or all orders, with each status's step number and end time."""
    store = Store(spark, data_dir)
    if order_id is None:
        history = store.read(HISTORY_TABLE)
    else:
        history = read_history_by_order(store).where(F.col("order_id") == order_id)
    return with_window_columns(
        history,
        ["order_id"],
        HISTORY_SORT_KEYS,
        step=position(),
        ended_at=lead("changed_at"),
    ).select(
        "order_id",
        "step",
        "history_id",
        "old_status",
        "new_status",
        "changed_at",
        "ended_at",
    )


def status_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    earlier: datetime = datetime(2026, 6, 1, tzinfo=UTC),
    later: datetime = datetime(2026, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """List orders whose status differs between two point-in-time snapshots, including new orders.

    Orders whose status changed and then reverted are excluded.
    """
    history = Store(spark, data_dir).read(HISTORY_TABLE)
    old_status = latest_row(F.col("changed_at") < timestamp_literal(earlier))[
        "new_status"
    ]
    return (
        history.where(F.col("changed_at") < timestamp_literal(later))
        .groupBy("order_id")
        .agg(old_status.alias("old_status"), latest_row().alias("last"))
        .select("order_id", "old_status", "last.new_status", "last.changed_at")
        .where(~F.equal_null("old_status", "new_status"))
    )


def time_in_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long orders stay in each status, per warehouse, with exact percentiles.

    Consecutive rows with the same status form one interval. Open-ended intervals are excluded.
    """
    history, orders = Store(spark, data_dir).read_all(HISTORY_TABLE, "shop_orders")
    transitions = with_previous_status(history).where(
        ~F.equal_null("status_before", "new_status")
    )
    duration_micros = F.unix_micros("left_at") - F.unix_micros("changed_at")
    intervals = with_window_columns(
        transitions,
        ["order_id"],
        HISTORY_SORT_KEYS,
        no_larger_than=history,
        left_at=lead("changed_at"),
    )
    durations = (
        intervals.where(F.col("left_at").isNotNull())
        .join(orders.select("order_id", "warehouse_id"), "order_id")
        .withColumnRenamed("new_status", "status")
        .withColumn("seconds", floor_div(duration_micros, MICROS_PER_SECOND))
    )
    percentiles = {
        "median_seconds": (1, 2),
        "p90_seconds": (9, 10),
        "max_seconds": (1, 1),
    }
    return exact_quantiles(
        durations, ["warehouse_id", "status"], "seconds", **percentiles
    ).select(
        "warehouse_id",
        "status",
        F.col("row_count").alias("stay_count"),
        (F.col("total") / F.col("row_count")).alias("mean_seconds"),
        *percentiles,
    )


def _lifecycle_stage(status_col: str) -> Column:
    """Map a status to its lifecycle stage: 1 paid, 2 shipped, 3 delivered, otherwise 0."""
    return F.coalesce(
        F.array_position(F.lit(list(statuses.SOLD)), F.col(status_col)), F.lit(0)
    )


def order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders that reached each funnel stage or were cancelled, per warehouse and month.

    Uses both the current status and every status in the history, which limits the impact of
    missing history rows.
    """
    orders, history = Store(spark, data_dir).read_all("shop_orders", HISTORY_TABLE)
    logged_stages = history.groupBy("order_id").agg(
        F.max(
            F.greatest(_lifecycle_stage("old_status"), _lifecycle_stage("new_status"))
        ).alias("logged_stage")
    )
    max_stage = F.greatest(_lifecycle_stage("status"), "logged_stage")
    is_cancelled = F.col("status") == CANCELLED
    stage_counts = (
        F.count_if(max_stage >= stage).alias(f"reached_{status}")
        for stage, status in enumerate(statuses.SOLD, start=1)
    )
    return (
        orders.join(logged_stages, "order_id", "left")
        .groupBy("warehouse_id", utc_month("created_at").alias("order_month"))
        .agg(
            F.count("*").alias("order_count"),
            *stage_counts,
            F.count_if(is_cancelled).alias("cancelled_count"),
            F.count_if(is_cancelled & (max_stage >= 1)).alias(
                "cancelled_after_payment"
            ),
        )
    )


def daily_order_backlog(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2024, 1, 1),
    last: date = date(2026, 9, 23),
) -> DataFrame:
    """Reconstruct end-of-day open order counts per warehouse from the status history.

    Each history row decrements the count for the previous row's status and increments its own.
    The deltas are summed per day and then accumulated, which avoids exploding orders by day.
    """
    store = Store(spark, data_dir)
    history, orders, warehouses = store.read_all(
        HISTORY_TABLE, "shop_orders", "warehouses"
    )

    def compute_delta(*target_statuses: str) -> Column:
        is_in = status_in("new_status", target_statuses)
        was_in = status_in("status_before", target_statuses)
        return is_in.cast("int") - was_in.cast("int")

    deltas = {
        "pending_orders": compute_delta(PENDING),
        "paid_orders": compute_delta(PAID),
        "open_amount": compute_delta(PENDING, PAID) * F.col("total_amount"),
    }
    day = F.greatest(utc_date("changed_at"), F.lit(first)).alias("backlog_date")
    daily_deltas = (
        with_previous_status(history)
        .where(statuses.is_open("new_status") | statuses.is_open("status_before"))
        .join(orders, "order_id")
        .groupBy("warehouse_id", day)
        .agg(*(F.sum(delta).alias(name) for name, delta in deltas.items()))
    )
    days = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 day"))
    date_spine = warehouses.select(
        "warehouse_id", F.explode(days).alias("backlog_date")
    )
    cumulative_window = Window.partitionBy("warehouse_id").orderBy("backlog_date")
    return (
        date_spine.join(daily_deltas, ["warehouse_id", "backlog_date"], "left")
        .withColumns(
            {
                name: F.sum(F.coalesce(name, F.lit(0))).over(cumulative_window)
                for name in deltas
            }
        )
        .withColumn("open_amount", F.col("open_amount").cast(MONEY_SUM))
    )


def stock_movement_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive reservations, releases and shipments from the status history, with running balances.

    An order reserves stock when it becomes open, and ships or releases that stock when it is no
    longer open. Balances are tracked per product and warehouse and start from 0.
    """
    history, orders, items = Store(spark, data_dir).read_all(
        HISTORY_TABLE, "shop_orders", "order_items"
    )
    movements = (
        with_previous_status(history)
        .withColumn("movement", statuses.stock_movement("status_before", "new_status"))
        .where(F.col("movement").isNotNull())
        .join(orders.select("order_id", "warehouse_id"), "order_id")
    )
    ledger_entries = materialize(
        join_skewed_to_aggregate(
            movements, units_per_product(items), "order_id", "inner"
        ).select("history_id", *STOCK_KEY, "changed_at", "movement", "units")
    )
    units = F.col("units")
    movement = F.col("movement")
    return with_window_columns(
        ledger_entries,
        STOCK_KEY,
        HISTORY_SORT_KEYS,
        reserved_balance=running_sum(
            F.when(movement == "reserve", units).otherwise(-units)
        ),
        shipped_to_date=running_sum(F.when(movement == "ship", units)),
    )
