"""Idempotent repair jobs that restore the store's invariants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import MONEY, line_total, money_or_zero
from stockwright.operators import history
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.stock import (
    QUANTITY_COLUMNS,
    available_quantity,
    reserve_open_demand,
)
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store, append_rows, upsert_rows, overwrite_rows


def rebuild_reservations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute reserved quantities from open orders, raising on-hand stock to cover shortfalls.

    Demand with no matching inventory row is ignored. Returns the full updated inventory.
    """
    store = Store(spark, data_dir, output_dir)
    inventory, orders, items = store.read_all("inventory", "shop_orders", "order_items")
    rebuilt = materialize(reserve_open_demand(inventory, orders, items))
    store.publish({"inventory": overwrite_rows(rebuilt)})
    return rebuilt.select(
        *STOCK_KEY, *QUANTITY_COLUMNS, available_quantity(), "changed"
    )


def backfill_creation_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing creation rows in the order status history and return the new rows.

    The initial status is the `old_status` of the order's earliest history row, or the order's
    current status if it has no history.
    """
    store = Store(spark, data_dir, output_dir)
    orders, existing_history = store.read_all("shop_orders", "order_status_history")
    history_summary = existing_history.groupBy("order_id").agg(
        F.bool_or(F.col("old_status").isNull()).alias("has_creation"),
        F.min_by("old_status", F.struct(*history.HISTORY_SORT_KEYS)).alias(
            "first_status"
        ),
    )
    orders_to_backfill = (
        orders.join(history_summary, "order_id", "left")
        .where(~F.equal_null("has_creation", F.lit(True)))
        .select(
            "order_id",
            "created_at",
            F.coalesce("first_status", "status").alias("status"),
        )
    )
    with_ids = history.with_history_ids(
        orders_to_backfill, existing_history, ["created_at", "order_id"], orders
    )
    creation_rows = materialize(history.creation_rows(with_ids, F.col("history_id")))
    store.publish({"order_status_history": append_rows(creation_rows)})
    return creation_rows


def deduplicate_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate lines by order and product, keeping the line with the smallest id unchanged.

    Order totals are not adjusted; use `reconcile_order_totals` for that. Returns the deduplicated
    lines.
    """
    store = Store(spark, data_dir, output_dir)
    deduplicated = materialize(
        store.read("order_items")
        .groupBy("order_id", "product_id")
        .agg(
            F.min("order_item_id").alias("order_item_id"),
            *(
                F.min_by(name, "order_item_id").alias(name)
                for name in ("quantity", "unit_price")
            ),
            (F.count("*") - 1).alias("removed_lines"),
        )
    )
    store.publish({"order_items": overwrite_rows(deduplicated)})
    return deduplicated


def derive_line_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order line with its exact total to the `priced_order_items` table.

    Lines whose total overflows the `MONEY` type are written to `line_total_quarantine` instead.
    """
    store = Store(spark, data_dir, output_dir)
    total = F.col("line_total")
    lines = store.read("order_items").withColumn(
        "line_total", line_total().try_cast(MONEY)
    )
    overflow_lines = lines.where(total.isNull()).withColumn(
        "sqlstate", F.lit(errors.OUT_OF_RANGE)
    )
    valid_lines = lines.where(total.isNotNull())
    tables = {
        "priced_order_items": valid_lines,
        "line_total_quarantine": overflow_lines,
    }
    store.publish({table: overwrite_rows(df) for table, df in tables.items()})
    return union_by_name(store.read_all(*tables)).select(
        "order_item_id", "order_id", total, "sqlstate"
    )


def merge_duplicate_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate customers by case-insensitive email, keeping the account with the smallest id.

    Orders are reassigned to the surviving account. Returns the removed accounts, each with its
    `survivor_id` and the count and total amount of its reassigned orders.
    """
    store = Store(spark, data_dir, output_dir)
    customers, orders = store.read_all("customers", "shop_orders")
    accounts = customers.select("customer_id", F.lower("email").alias("email"))
    duplicate_emails = (
        accounts.groupBy("email")
        .agg(
            F.min("customer_id").alias("survivor_id"),
            F.count("*").alias("account_count"),
        )
        .where(F.col("account_count") > 1)
    )
    duplicate_accounts = materialize(
        join_skewed_to_aggregate(accounts, duplicate_emails, "email", "inner")
        .where(F.col("customer_id") != F.col("survivor_id"))
        .select("customer_id", "survivor_id")
    )
    affected_orders = orders.join(duplicate_accounts, "customer_id")
    deduplicated = customers.join(duplicate_accounts, "customer_id", "left_anti")
    reassigned = affected_orders.withColumn("customer_id", F.col("survivor_id"))
    store.publish(
        {
            "customers": overwrite_rows(deduplicated),
            "shop_orders": upsert_rows(reassigned, ["order_id"]),
        }
    )
    totals = affected_orders.groupBy("customer_id").agg(
        F.count("*").alias("moved_orders"), F.sum("total_amount").alias("moved_amount")
    )
    return (
        duplicate_accounts.join(totals, "customer_id", "left")
        .fillna(0, ["moved_orders"])
        .withColumn("moved_amount", money_or_zero("moved_amount"))
    )
