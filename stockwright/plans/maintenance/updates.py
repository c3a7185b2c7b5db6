"""Bulk updates, and constraint enforcement for unvalidated stores."""

from collections.abc import Mapping
from datetime import datetime
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.statuses import CANCELLED, PENDING
from stockwright.functions.times import AS_OF, timestamp_literal
from stockwright.operators import edits, history, stock
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.sources.schemas import (
    STOCK_KEY,
    STORE_SCHEMAS,
    get_column_names,
    id_column,
    primary_key,
)
from stockwright.sources.store import (
    DELETED_COLUMN,
    Change,
    Store,
    append_rows,
    upsert_rows,
    overwrite_rows,
)

UPDATE_LOG = "update_log"


class Update(NamedTuple):
    """A bulk update that sets `values` on the rows of `table` matching `condition`.

    `condition` and `values` may reference columns of `lookup`, which is left-joined on its first
    column. That column must be a unique key.
    """

    table: str
    condition: Column | str
    values: Mapping[str, Column]
    lookup: DataFrame | None = None


def validate_update(store: Store, update: Update) -> DataFrame:
    """Return the result of `edits.validate_updates` for the rows matching the update."""
    df = store.read(update.table)
    if update.lookup is not None:
        df = df.join(update.lookup, update.lookup.columns[0], "left")
    target_rows = df.where(update.condition)
    return edits.validate_updates(update.table, target_rows, update.values, store.read)


def build_update_changes(
    store: Store, update: Update, validated: DataFrame, changed_at: datetime
) -> dict[str, Change]:
    """Build upserts for rows whose values changed, plus a history row per order status change."""
    table, before = update.table, F.col("before")
    changed_rows = validated.where(
        ~F.struct(*get_column_names(table)).eqNullSafe(before)
    )
    changes, update_columns = {}, list(update.values)
    if table == "inventory" and update.values.keys() & set(STOCK_KEY):
        rekeyed_rows = changed_rows.where(
            " OR ".join(f"{name} != before.{name}" for name in STOCK_KEY)
        )
        tombstones = rekeyed_rows.select("before.*", F.lit(True).alias(DELETED_COLUMN))
        changed_rows = union_by_name(
            [changed_rows.withColumn(DELETED_COLUMN, F.lit(False)), tombstones]
        )
        update_columns = []
    if table == "shop_orders" and "status" in update.values:
        transitions = changed_rows.where(F.col("status") != before["status"]).select(
            "order_id",
            before["status"].alias("old_status"),
            F.col("status").alias("new_status"),
            timestamp_literal(changed_at).alias("changed_at"),
        )
        existing_history = store.read("order_status_history")
        with_ids = history.with_history_ids(
            transitions, existing_history, ["order_id"], no_larger_than=validated
        )
        changes["order_status_history"] = append_rows(with_ids)
    return changes | {
        table: upsert_rows(changed_rows, primary_key(table), sets=update_columns)
    }


def apply_checked_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Apply six bulk updates in sequence, skipping row changes that would violate a constraint.

    The updates raise active product prices by 5%, remap products in categories that differ only in
    case to the oldest one, normalize emails, write off one unit per inventory row, attempt to zero
    the derived available quantity, and cancel pending orders. They are published atomically with
    the update log and are not reapplied if that log already exists. Returns every targeted row
    with its `sqlstate` and resulting value.
    """
    store = Store(spark, data_dir, output_dir)
    if not store.has(UPDATE_LOG):
        with store.together():
            log_entries = []
            for update_no, update in enumerate(_build_corrections(store), 1):
                validated = validate_update(store, update)
                store.publish(build_update_changes(store, update, validated, as_of))
                log_entries.append(_build_log_entries(update_no, update, validated))
            store.publish({UPDATE_LOG: overwrite_rows(union_by_name(log_entries))})
    return store.read(UPDATE_LOG).drop("rule")


def _build_corrections(store: Store) -> list[Update]:
    categories = store.read("categories").select(
        "category_id", F.lower("name").alias("name")
    )
    canonical_ids = categories.groupBy("name").agg(
        F.min("category_id").alias("oldest_id")
    )
    category_mapping = join_skewed_to_aggregate(
        categories, canonical_ids, "name"
    ).select("category_id", "oldest_id")
    new_price = F.round(F.col("price") * Decimal("1.05"), 2)
    is_unpaid = F.col("status").isin(PENDING, CANCELLED)
    return [
        Update("products", "is_active", {"price": new_price}),
        Update(
            "products", "true", {"category_id": F.col("oldest_id")}, category_mapping
        ),
        Update("customers", "true", {"email": F.lower(F.trim("email"))}),
        Update(
            "inventory", "true", {"quantity_on_hand": F.col("quantity_on_hand") - 1}
        ),
        Update("inventory", "true", {"quantity_available": F.lit(0)}),
        Update("shop_orders", is_unpaid, {"status": F.lit(CANCELLED)}),
    ]


def _build_log_entries(
    update_no: int, update: Update, validated: DataFrame
) -> DataFrame:
    (column,) = update.values
    value = (
        stock.available_quantity() if column == "quantity_available" else F.col(column)
    )
    return validated.select(
        F.lit(update_no).alias("update_no"),
        *_row_key_columns(update.table),
        "refusal.sqlstate",
        (~F.struct(*get_column_names(update.table)).eqNullSafe(F.col("before"))).alias(
            "changed"
        ),
        value.cast("string").alias("value_after"),
        F.col("refusal.message").alias("rule"),
    )


def _row_key_columns(table: str) -> list[Column]:
    warehouse_id = (
        F.col("warehouse_id") if table == "inventory" else F.lit(0).cast("long")
    )
    return [
        F.lit(table).alias("table_name"),
        F.col(id_column(table)).alias("row_id"),
        warehouse_id.alias("warehouse_id"),
    ]


def enforce_store_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Remove rows that violate the store's constraints, processing parent tables first.

    A row is rejected if it violates a value constraint, duplicates the key of a valid row with a
    smaller id, or references a missing or rejected parent. The full row is moved to `TABLE_rejects`
    in the same commit. Rejections never propagate from child to parent. Returns the rows rejected
    in this run.
    """
    store = Store(spark, data_dir, output_dir)
    validated_tables = {}
    changes = {}
    reject_reports = []
    constraint_name = F.when(
        F.col("refusal.sqlstate") != errors.OUT_OF_RANGE, F.col("refusal.message")
    )
    for table in STORE_SCHEMAS:
        validated = validated_tables[table] = edits.validate_copies(
            table, store.read(table), validated_tables.get
        )
        rejected = validated.where(F.col("refusal").isNotNull()).select(
            *get_column_names(table),
            "refusal.sqlstate",
            constraint_name.alias("constraint_name"),
            "cascaded",
        )
        changes[table] = overwrite_rows(validated.where(F.col("refusal").isNull()))
        changes[f"{table}_rejects"] = append_rows(rejected)
        reject_reports.append(
            rejected.select(*_row_key_columns(table), *rejected.columns[-3:])
        )
    store.publish(changes)
    return union_by_name(reject_reports)
