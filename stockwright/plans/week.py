"""Weekly pipeline for a single store, from ingestion to cleanup."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import money_sum
from stockwright.operators.joins import union_by_name
from stockwright.operators.stock import available_quantity
from stockwright.plans.loading import ingest
from stockwright.plans.loading.datasets import control_totals
from stockwright.plans.maintenance.deletes import purge_cancelled_orders
from stockwright.plans.maintenance.repairs import (
    merge_duplicate_customers,
    rebuild_reservations,
)
from stockwright.plans.reports.daily import daily_sales
from stockwright.plans.serving.mixed import replay_mixed_requests
from stockwright.plans.serving.statuses import expire_pending_orders
from stockwright.plans.summaries import DAILY_SALES_TABLE, refresh_daily_sales_changes
from stockwright.sources.scratch import short_lived
from stockwright.sources.store import Store, as_step

# Each step publishes once.
STEPS = (
    daily_sales,
    ingest.ingest_products,
    ingest.ingest_customers,
    ingest.merge_stock_counts,
    ingest.ingest_orders,
    merge_duplicate_customers,
    rebuild_reservations,
    expire_pending_orders,
    replay_mixed_requests,
    purge_cancelled_orders,
)


def run_trading_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    week: str = "trading_week",
) -> DataFrame:
    """Ingest staged rows, run repairs, process requests, purge orders and refresh daily sales.

    Each step reads the previous step's output and records its completion under `week` when it
    publishes, so an interrupted run resumes at the next step. Returns row counts and control
    totals for the final store by table, order status, warehouse and sales date.
    """
    output_dir = Store(spark, data_dir, output_dir).output_dir
    for step_index, job in enumerate(STEPS):
        if not Store(spark, data_dir, output_dir).has_batch(week, step_index):
            with as_step(week, step_index), short_lived():
                job(spark, data_dir, output_dir)
    store = Store(spark, data_dir, output_dir)
    with short_lived():
        if pending_changes := refresh_daily_sales_changes(store):
            store.publish(pending_changes)

    def compute_totals(
        metric: str, table: str, group_col: str, amount: Column | str
    ) -> DataFrame:
        grouped = store.read(table).groupBy(
            F.lit(metric), F.col(group_col).cast("string")
        )
        return grouped.agg(F.count("*"), money_sum(amount))

    metric_dfs = [
        control_totals(store).select(F.lit("table"), "*"),
        compute_totals("status", "shop_orders", "status", "total_amount"),
        compute_totals("warehouse", "inventory", "warehouse_id", available_quantity()),
        compute_totals("sales_day", DAILY_SALES_TABLE, "sales_date", "revenue"),
    ]
    return union_by_name(
        df.toDF("metric", "item", "row_count", "control_total") for df in metric_dfs
    )
