"""Sorted copies of orders, order lines and status history that act as indexes for reports.

Lines are denormalized with their order's timestamp or customer, so the same filter prunes both
tables. Reads merge a copy with any changes published since it was written, and fall back to the
source tables when there is no usable copy, so reports are never stale.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import line_total, money_sum
from stockwright.functions.times import utc_date, utc_month
from stockwright.operators.history import latest_row
from stockwright.operators.joins import union_by_name
from stockwright.operators.layout import MONTH, by_month, clustered
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.schemas import id_column
from stockwright.sources.store import (
    DELETED_COLUMN,
    Change,
    TableDiff,
    Store,
    upsert_rows,
    overwrite_rows,
)


class SortedCopy(NamedTuple):
    """A copy of `table` sorted by `column`. Order lines inherit the column from their order."""

    table: str
    column: str

    @property
    def name(self) -> str:
        return f"{self.table}_by_{self.column}"

    @property
    def sources(self) -> list[str]:
        return (
            [self.table, "shop_orders"] if self.table == "order_items" else [self.table]
        )


class OrdersWithItems(NamedTuple):
    """Orders and their order lines."""

    orders: DataFrame
    items: DataFrame


_HISTORY_COPY = SortedCopy("order_status_history", "order_id")
SORTED_COPIES = (
    SortedCopy("shop_orders", "created_at"),
    SortedCopy("order_items", "created_at"),
    SortedCopy("shop_orders", "customer_id"),
    SortedCopy("order_items", "customer_id"),
    _HISTORY_COPY,
)


def read_order_tables_by(store: Store, column: str) -> OrdersWithItems:
    """Read orders and order lines, optimized for filtering on `created_at` or `customer_id`.

    Copies sorted by time also have the `MONTH` partition column. Lines include `column` only when
    they are read from a copy.
    """
    return OrdersWithItems(
        *(
            _read(store, SortedCopy(table, column))
            for table in ("shop_orders", "order_items")
        )
    )


def read_history_by_order(store: Store) -> DataFrame:
    return _read(store, _HISTORY_COPY)


def build_report_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build sorted copies of orders, lines and history for reports by date, customer and order.

    Reports and SQL functions on this store can then skip the files they do not need. Subsequent
    runs refresh the copies incrementally. Returns one summary row for every order id that appears
    in any of the copies.
    """
    store = Store(spark, data_dir, output_dir)
    changes = {
        copy.name: change
        for copy in SORTED_COPIES
        if (change := _build_refresh_change(store, copy))
    }
    if changes:
        store.publish(changes)

    orders, items = read_order_tables_by(store, "customer_id")
    dfs = [orders, items.drop("customer_id"), read_history_by_order(store)]
    return (
        union_by_name(dfs)
        .groupBy("order_id")
        .agg(
            utc_date(F.min("created_at")).alias("order_date"),
            F.min("customer_id").alias("customer_id"),
            F.count("order_item_id").alias("line_count"),
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("item_count"),
            money_sum(line_total()).alias("line_amount"),
            F.count("history_id").alias("history_rows"),
            latest_row(F.col("history_id").isNotNull())["new_status"].alias(
                "last_status"
            ),
        )
    )


def _read(store: Store, copy: SortedCopy) -> DataFrame:
    backlog = store.backlog(copy.name, *copy.sources)
    if backlog is None:
        return store.read(copy.table)
    if not backlog:
        return store.read(copy.name)
    stale_ids, upserts = _compute_copy_diff(store, copy, backlog)
    unchanged = store.read(copy.name).join(
        stale_ids, id_column(copy.table), "left_anti"
    )
    if MONTH in unchanged.columns:
        upserts = upserts.withColumn(MONTH, utc_month(copy.column))
    return unchanged.unionByName(upserts)


def _build_refresh_change(store: Store, copy: SortedCopy) -> Change | None:
    primary_key = id_column(copy.table)
    is_partitioned = copy.column == "created_at"
    options = {
        "sources": copy.sources,
        "partition_by": [MONTH] if is_partitioned else [],
    }
    apply_layout = by_month if is_partitioned else clustered
    backlog = store.backlog(copy.name, *copy.sources)
    if backlog is None:
        df = _with_sort_column(store.read(copy.table), store.read("shop_orders"), copy)
        return overwrite_rows(apply_layout(df, copy.column, primary_key), **options)
    if not backlog:
        return None
    stale_ids, upserts = _compute_copy_diff(store, copy, backlog)
    deletes = (
        stale_ids.join(upserts, primary_key, "left_anti")
        .distinct()
        .withColumn(DELETED_COLUMN, F.lit(True))
    )
    df = union_by_name([upserts.withColumn(DELETED_COLUMN, F.lit(False)), deletes])
    return upsert_rows(
        apply_layout(df, copy.column, primary_key), [primary_key], **options
    )


def _with_sort_column(df: DataFrame, orders: DataFrame, copy: SortedCopy) -> DataFrame:
    if copy.column in df.columns:
        return df
    return df.join(orders.select("order_id", copy.column), "order_id", "left")


def _compute_copy_diff(
    store: Store, copy: SortedCopy, backlog: dict[str, TableDiff]
) -> TableDiff:
    """Return the ids of a copy's stale rows and the rows to upsert.

    After appends and status changes, both are derived from the newly published directories alone.
    """
    primary_key = id_column(copy.table)
    removed, added = backlog.get(copy.table, (store.read(copy.table).limit(0),) * 2)
    if copy.table == "order_items":
        orders = prune_to_range(store.read("shop_orders"), added, "order_id")
        added = _with_sort_column(added, orders, copy)
        if "shop_orders" in backlog:
            added = added.unionByName(
                _find_moved_lines(store, copy, backlog["shop_orders"])
            ).distinct()
    stale_ids = added.select(primary_key)
    if store.columns_set(copy.name, copy.table) is None:
        stale_ids = stale_ids.union(removed.select(primary_key))
    return TableDiff(stale_ids, added)


def _find_moved_lines(
    store: Store, copy: SortedCopy, orders_diff: TableDiff
) -> DataFrame:
    """Return the lines whose order was inserted, was deleted or had its sort key updated."""
    lines = store.read(copy.table)
    updated_cols = store.columns_set(copy.name, "shop_orders")
    lines_append_only = store.columns_set(copy.name, copy.table) == set()
    if (
        lines_append_only
        and updated_cols is not None
        and copy.column not in updated_cols
    ):
        orphans = (
            store.read(copy.name)
            .where(F.col(copy.column).isNull())
            .select(lines.columns)
        )
        return orphans.join(
            orders_diff.added.select("order_id", copy.column), "order_id"
        )
    old_keys, new_keys = (df.select("order_id", copy.column) for df in orders_diff)
    changed_keys = old_keys.exceptAll(new_keys).union(new_keys.exceptAll(old_keys))
    lines = prune_to_range(lines, changed_keys, "order_id").join(
        changed_keys, "order_id", "left_semi"
    )
    return _with_sort_column(lines, new_keys, copy)
