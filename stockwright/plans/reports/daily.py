"""Pre-aggregated daily sales, so reports over long date ranges avoid scanning order lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.statuses import STATUSES, status_in
from stockwright.operators.layout import MONTH, filter_date_range
from stockwright.plans.summaries import (
    DAILY_KEY,
    DAILY_SALES_TABLE,
    rebuild_daily_sales_changes,
    compute_daily_sales_update,
)
from stockwright.sources.store import DELETED_COLUMN, Store


def daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate and publish units, revenue and distinct orders per UTC day and product."""
    store = Store(spark, data_dir, output_dir)
    store.publish(rebuild_daily_sales_changes(store))
    return store.read(DAILY_SALES_TABLE).drop(MONTH)


def read_daily_sales(
    spark: SparkSession, store_dir: str, first: date, last: date
) -> DataFrame:
    """Read the published daily sales for a date range, pruning month partitions outside it."""
    return filter_date_range(
        Store(spark, store_dir).read(DAILY_SALES_TABLE), "sales_date", first, last
    )


def refresh_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily sales for orders paid or cancelled after their day was aggregated.

    Each order takes its latest valid requested status, without enforcing lifecycle rules. Lines
    are added or subtracted only for orders that enter or leave a sold status as a result, or that
    any job has added or changed since the table was computed. The table is built first if it does
    not exist. Returns the rows that were inserted, updated or deleted.
    """
    store = Store(spark, data_dir, output_dir)
    if not store.has(DAILY_SALES_TABLE):
        store.publish(rebuild_daily_sales_changes(store))
    requested_statuses = (
        store.read("status_requests")
        .where(status_in("new_status", STATUSES))
        .groupBy("order_id")
        .agg(F.max_by("new_status", "request_id").alias("counted_as"))
    )
    update = compute_daily_sales_update(store, requested_statuses)
    store.publish(update.changes)

    before = F.col("before")
    not_deleted = ~F.col(DELETED_COLUMN)
    has_changed = (before["units_sold"] != F.col("units_sold")) | (
        before["revenue"] != F.col("revenue")
    )
    action = (
        F.when(before.isNull(), "inserted")
        .when(~not_deleted, "deleted")
        .when(has_changed, "updated")
    )
    return update.rows.select(
        *DAILY_KEY,
        action.alias("action"),
        before["units_sold"].alias("old_units"),
        before["revenue"].alias("old_revenue"),
        F.when(not_deleted, F.col("units_sold")).alias("new_units"),
        F.when(not_deleted, F.col("revenue")).alias("new_revenue"),
    ).where(F.col("action").isNotNull())
