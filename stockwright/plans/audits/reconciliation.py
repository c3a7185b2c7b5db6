"""Reconciliation checks for values stored in more than one table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import (
    MONEY,
    MONEY_SUM,
    is_in_money_range,
    line_total,
    money_sum,
)
from stockwright.operators.history import latest_row
from stockwright.operators.stock import open_demand
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store, upsert_rows, overwrite_rows


def reconcile_order_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find and correct order totals that differ from the sum of their order lines.

    If the computed total is negative or out of range, the order is left unchanged and reported in
    the `uncorrectable_totals` table. Orders without lines are skipped.
    """
    store = Store(spark, data_dir, output_dir)
    orders, items = store.read_all("shop_orders", "order_items")
    stored = F.col("total_amount")
    computed = F.col("computed_total")
    order_totals = items.groupBy("order_id").agg(
        money_sum(line_total()).alias("computed_total"),
        F.count("*").alias("line_count"),
    )
    sqlstate = F.when(~is_in_money_range(computed), errors.OUT_OF_RANGE).when(
        computed < 0, errors.CHECK_VIOLATION
    )
    mismatched = materialize(
        orders.join(order_totals, "order_id")
        .where(stored != computed)
        .withColumn("sqlstate", sqlstate)
    )
    can_correct = F.col("sqlstate").isNull()
    corrected = mismatched.where(can_correct).withColumn(
        "total_amount", computed.cast(MONEY)
    )
    uncorrectable = mismatched.where(~can_correct).select(
        "order_id", stored, computed, "sqlstate"
    )
    store.publish(
        {
            "shop_orders": upsert_rows(corrected, ["order_id"]),
            "uncorrectable_totals": overwrite_rows(uncorrectable),
        }
    )
    difference = (stored - computed).cast(MONEY_SUM).alias("difference")
    return mismatched.select("order_id", stored, computed, difference, "line_count")


def reconcile_reservations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reserved quantities that differ from open demand, and demand with no inventory row."""
    store = Store(spark, data_dir)
    inventory, orders, items = store.read_all("inventory", "shop_orders", "order_items")
    reserved = F.col("quantity_reserved")
    demand = F.col("open_quantity")
    mismatch_type = (
        F.when(reserved.isNull(), "no_inventory_row")
        .when(reserved > demand, "over_reserved")
        .when(reserved < demand, "under_reserved")
    )
    return (
        inventory.join(open_demand(orders, items), STOCK_KEY, "full")
        .fillna(0, ["open_quantity"])
        .select(*STOCK_KEY, reserved, demand, mismatch_type.alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def reconcile_order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are inconsistent with their status history.

    Each order must have exactly one creation row, timestamped at its `created_at`, and its status
    must match the latest history row.
    """
    orders, history = Store(spark, data_dir).read_all(
        "shop_orders", "order_status_history"
    )
    is_creation = F.col("old_status").isNull()
    history_summary = history.groupBy("order_id").agg(
        latest_row()["new_status"].alias("last_status"),
        F.count_if(is_creation).alias("creation_rows"),
    )
    creation_counts = (
        history.where(is_creation)
        .groupBy("order_id", F.col("changed_at").alias("created_at"))
        .agg(F.count("*").alias("timely_creation_rows"))
    )
    count_columns = ["creation_rows", "timely_creation_rows"]
    has_one_creation = (F.col("creation_rows") == 1) & (
        F.col("timely_creation_rows") == 1
    )
    return (
        orders.join(creation_counts, ["order_id", "created_at"], "left")
        .join(history_summary, "order_id", "left")
        .fillna(0, count_columns)
        .where(~has_one_creation | ~F.equal_null("status", "last_status"))
        .select("order_id", "status", "last_status", *count_columns)
    )


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have no order lines, regardless of status."""
    orders, items = Store(spark, data_dir).read_all("shop_orders", "order_items")
    orders_with_lines = items.select("order_id").distinct()
    return orders.join(orders_with_lines, "order_id", "left_anti").drop("warehouse_id")


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers who have never placed an order. Cancelled orders count as placed."""
    customers, orders = Store(spark, data_dir).read_all("customers", "shop_orders")
    customers_with_orders = orders.select("customer_id").distinct()
    unmatched_customers = customers.join(
        customers_with_orders, "customer_id", "left_anti"
    )
    return unmatched_customers.select("customer_id", "email", "created_at")
