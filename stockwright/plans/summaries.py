"""Incrementally maintained aggregates of the store's tables, regardless of which job wrote to them.

Each summary tracks the source state it last processed. A refresh subtracts the rows removed since
then and adds the new ones, so its cost scales with the size of the change rather than the store.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.statuses import is_sold
from stockwright.operators import sales
from stockwright.operators.joins import apply_deltas, union_by_name
from stockwright.operators.layout import (
    MONTH,
    by_month,
    task_count,
    with_month_partition,
)
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.scratch import materialize, row_count
from stockwright.sources.store import (
    DELETED_COLUMN,
    Change,
    TableDiff,
    Store,
    empty_table,
    upsert_rows,
    overwrite_rows,
)

DAILY_SALES_TABLE = "daily_sales"
DAILY_KEY = ["sales_date", "product_id"]
DAILY_MEASURES = ["units_sold", "revenue", "order_count"]
_DAILY_SOURCES = ("shop_orders", "order_items")
# Status overrides: orders aggregated into daily sales under a status other than their stored one.
_OVERRIDES_TABLE = "daily_sales_statuses"
_OVERRIDE_SCHEMA = "order_id bigint, counted_as string"

# Source table -> measure name -> expression for one row's contribution to its product's total.
Measures = dict[str, dict[str, Column]]


class SalesUpdate(NamedTuple):
    """Changed daily sales rows, with prior values in `before`, and the table changes to publish."""

    rows: DataFrame
    changes: dict[str, Change]


def stock_measures() -> Measures:
    on_hand = F.col("quantity_on_hand")
    reserved = F.col("quantity_reserved")
    return {
        "products": {"listed": F.lit(1)},
        "inventory": {
            "quantity_on_hand": on_hand,
            "quantity_reserved": reserved,
            "quantity_available": on_hand - reserved,
        },
    }


def refresh_product_totals(
    store: Store, table: str, measures: Measures
) -> dict[str, Change]:
    """Build the changes that refresh a table of per-product totals; empty if it is up to date."""

    def select_measures(source: str, rows: DataFrame, sign: int = 1) -> DataFrame:
        signed_measures = (
            (sign * value).alias(name) for name, value in measures[source].items()
        )
        return rows.select("product_id", *signed_measures)

    def sum_by_product(dfs: list[DataFrame]) -> DataFrame:
        rows = union_by_name(dfs)
        sums = (F.sum(name).alias(name) for name in rows.columns[1:])
        return rows.groupBy("product_id").agg(*sums).fillna(0, rows.columns[1:])

    backlog = store.backlog(table, *measures)
    if backlog is None:
        totals = sum_by_product(
            [select_measures(source, store.read(source)) for source in measures]
        )
        return {table: overwrite_rows(totals.dropna(), sources=list(measures))}
    if not backlog:
        return {}
    delta_dfs = [store.read(table).limit(0)]
    for source, (removed, added) in backlog.items():
        delta_dfs += [
            select_measures(source, removed, -1),
            select_measures(source, added),
        ]
    totals = apply_deltas(
        store.read(table), sum_by_product(delta_dfs).dropna(), ["product_id"]
    ).drop("before")
    return {table: upsert_rows(totals, ["product_id"], sources=list(measures))}


def listed_products(store: Store, table: str) -> DataFrame:
    """Read a table of `stock_measures` totals, keeping only products in the catalogue."""
    return store.read(table).where(F.col("listed") > 0).drop("listed")


def build_daily_upsert(
    rows: DataFrame, num_partitions: int | None = None, **options
) -> Change:
    """Build an upsert of changed daily sales rows, partitioned by month like the target table."""
    return upsert_rows(
        by_month(rows, *DAILY_KEY, num_partitions),
        DAILY_KEY,
        partition_by=[MONTH],
        **options,
    )


def rebuild_daily_sales_changes(store: Store) -> dict[str, Change]:
    """Build the changes for a full rebuild of daily sales, using the stored order statuses."""
    orders, items = store.read_all(*_DAILY_SOURCES)
    num_partitions = task_count(store.spark, items.count())
    daily_sales = with_month_partition(
        sales.sales_per_day(orders, items, num_partitions, by_range=True), *DAILY_KEY
    )
    return {
        DAILY_SALES_TABLE: overwrite_rows(
            daily_sales, partition_by=[MONTH], sources=_DAILY_SOURCES
        ),
        _OVERRIDES_TABLE: overwrite_rows(empty_table(store.spark, _OVERRIDE_SCHEMA)),
    }


def refresh_daily_sales_changes(store: Store) -> dict[str, Change]:
    """Build the changes that make daily sales match a full rebuild; empty if up to date."""
    if not store.has(DAILY_SALES_TABLE):
        return rebuild_daily_sales_changes(store)
    if (
        store.backlog(DAILY_SALES_TABLE, *_DAILY_SOURCES) == {}
        and store.read(_OVERRIDES_TABLE).isEmpty()
    ):
        return {}
    return compute_daily_sales_update(
        store, empty_table(store.spark, _OVERRIDE_SCHEMA)
    ).changes


def compute_daily_sales_update(store: Store, statuses: DataFrame) -> SalesUpdate:
    """Compute the update to existing daily sales from current orders and `counted_as` overrides."""
    orders, items = store.read_all(*_DAILY_SOURCES)
    overrides = statuses.join(orders, "order_id").where(
        is_sold() != is_sold("counted_as")
    )
    overrides = materialize(overrides.select("order_id", "counted_as"))
    daily_sales = store.read(DAILY_SALES_TABLE).drop(MONTH)
    backlog = store.backlog(DAILY_SALES_TABLE, *_DAILY_SOURCES)
    if backlog is None:
        num_partitions = task_count(
            store.spark, max(daily_sales.count(), items.count())
        )
        totals = _diff_daily_sales(
            daily_sales,
            _aggregate_daily_sales(orders, items, overrides, num_partitions),
        )
    else:
        old_overrides = store.read(_OVERRIDES_TABLE)
        changed_dfs = [
            old_overrides.exceptAll(overrides),
            overrides.exceptAll(old_overrides),
        ]
        changed_dfs += [rows for diff in backlog.values() for rows in diff]
        affected_ids = materialize(
            union_by_name(rows.select("order_id") for rows in changed_dfs).distinct()
        )
        orders, items = (
            materialize(
                prune_to_range(rows, affected_ids, "order_id").join(
                    affected_ids, "order_id"
                )
            )
            for rows in (orders, items)
        )
        old_orders = _restore_previous_rows(
            orders, backlog.get("shop_orders"), "order_id"
        )
        old_items = _restore_previous_rows(
            items, backlog.get("order_items"), "order_item_id"
        )
        num_partitions = task_count(
            store.spark, row_count(old_items) + row_count(items)
        )
        old_sales = _aggregate_daily_sales(
            old_orders, old_items, old_overrides, num_partitions
        )
        retractions = old_sales.withColumns(
            {name: -F.col(name) for name in DAILY_MEASURES}
        )
        deltas = materialize(
            union_by_name(
                [
                    _aggregate_daily_sales(orders, items, overrides, num_partitions),
                    retractions,
                ]
            )
            .repartition(num_partitions, *DAILY_KEY)
            .groupBy(DAILY_KEY)
            .agg(
                *sales.sales_rollup_aggregates(),
                F.sum("order_count").alias("order_count"),
            )
            .where(" OR ".join(f"{name} != 0" for name in DAILY_MEASURES))
        )
        totals = apply_deltas(
            prune_to_range(daily_sales, deltas, "sales_date"), deltas, DAILY_KEY
        )
    rows = materialize(totals.withColumn(DELETED_COLUMN, F.col("order_count") == 0))
    num_partitions = task_count(store.spark, row_count(rows))
    daily_upsert = build_daily_upsert(
        rows.drop("before"), num_partitions, sources=_DAILY_SOURCES
    )
    return SalesUpdate(
        rows,
        {DAILY_SALES_TABLE: daily_upsert, _OVERRIDES_TABLE: overwrite_rows(overrides)},
    )


def _diff_daily_sales(table: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the rebuilt rows that differ from `table`, with prior values in `before`.

    Rows missing from the rebuild are returned with all measures set to 0.
    """
    previous = table.select(*DAILY_KEY, F.struct(*DAILY_MEASURES).alias("before"))
    zero_filled_measures = {name: F.coalesce(name, F.lit(0)) for name in DAILY_MEASURES}
    joined = rebuilt.join(previous, DAILY_KEY, "full").withColumns(zero_filled_measures)
    return joined.where(~F.struct(*DAILY_MEASURES).eqNullSafe(F.col("before")))


def _restore_previous_rows(
    rows: DataFrame, diff: TableDiff | None, key: str
) -> DataFrame:
    if diff is None:
        return rows
    return union_by_name([rows.join(diff.added, key, "left_anti"), diff.removed])


def _aggregate_daily_sales(
    orders: DataFrame, items: DataFrame, overrides: DataFrame, num_partitions: int
) -> DataFrame:
    orders_with_overrides = orders.join(overrides, "order_id", "left")
    status = F.coalesce("counted_as", "status")
    return sales.sales_per_day(
        orders_with_overrides.withColumn("status", status), items, num_partitions
    )
