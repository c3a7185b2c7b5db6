"""Tables maintained from the stream of new orders, which may arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.times import utc_week
from stockwright.operators import history, sales
from stockwright.operators.joins import union_by_name
from stockwright.operators.layout import MONTH, task_count
from stockwright.plans.summaries import DAILY_KEY, build_daily_upsert
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.schemas import SCHEMAS
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Change, Store, append_rows, upsert_rows
from stockwright.streaming.runner import Stream
from stockwright.streaming.totals import compute_updated_totals

CREATION_HISTORY = "order_creation_history"
LIVE_DAILY_SALES = "live_daily_sales"
WEEKLY_SALES = "weekly_sales"
WEEKLY_BEST_SELLERS = "weekly_best_sellers"
WEEKLY_KEY = ["week_start", "product_id"]
WEEKLY_TOP_N = 10


def _read_order_stream(stream: Stream) -> DataFrame:
    return stream.read("shop_orders").select("order_id", "status", "created_at")


def stream_order_creations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Record each incoming order's initial status in a history table that starts empty."""
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, CREATION_HISTORY, files_per_batch)
    stream.publish_batches(_read_order_stream(stream), _record, [CREATION_HISTORY])
    return store.read(CREATION_HISTORY).select(
        "order_id", "history_id", "old_status", "new_status", "changed_at"
    )


def _record(store: Store, orders: DataFrame) -> dict[str, Change]:
    existing_history = store.read_or_empty(
        CREATION_HISTORY, SCHEMAS["order_status_history"]
    )
    orders_with_ids = history.with_history_ids(orders, existing_history, ["order_id"])
    return {
        CREATION_HISTORY: append_rows(
            history.creation_rows(orders_with_ids, F.col("history_id"))
        )
    }


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain sales per UTC day and product, including late-arriving orders."""
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, LIVE_DAILY_SALES, files_per_batch)
    stream.publish_batches(
        _read_order_stream(stream), _upsert_daily_sales, [LIVE_DAILY_SALES]
    )
    return store.read(LIVE_DAILY_SALES).drop(MONTH)


def _upsert_daily_sales(store: Store, orders: DataFrame) -> dict[str, Change]:
    items = prune_to_range(store.read("order_items"), orders, "order_id")
    num_tasks = task_count(store.spark, items.count())
    deltas = sales.sales_per_day(orders, items, num_tasks)
    totals = compute_updated_totals(store, LIVE_DAILY_SALES, deltas, DAILY_KEY)
    return {LIVE_DAILY_SALES: build_daily_upsert(totals, num_tasks)}


def stream_weekly_best_sellers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the ten best-selling products per week, with weeks starting on Monday in UTC.

    Totals are stored for all products, so a product can re-enter the top ten. Only the weeks
    affected by a batch are re-ranked.
    """
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, WEEKLY_BEST_SELLERS, files_per_batch)
    stream.publish_batches(
        _read_order_stream(stream),
        _upsert_weekly_rankings,
        [WEEKLY_SALES, WEEKLY_BEST_SELLERS],
    )
    return store.read(WEEKLY_BEST_SELLERS)


def _upsert_weekly_rankings(store: Store, orders: DataFrame) -> dict[str, Change]:
    items = prune_to_range(store.read("order_items"), orders, "order_id")
    deltas = (
        sales.sold_lines(orders, items, utc_week("created_at").alias("week_start"))
        .groupBy(WEEKLY_KEY)
        .agg(*sales.line_sales_aggregates())
    )
    updated_totals = materialize(
        compute_updated_totals(store, WEEKLY_SALES, deltas, WEEKLY_KEY)
    )
    unchanged_totals = (
        store.read_or_empty(WEEKLY_SALES, updated_totals.schema)
        .join(updated_totals.select("week_start").distinct(), "week_start", "left_semi")
        .join(updated_totals, WEEKLY_KEY, "left_anti")
    )
    rankings = (
        sales.top_sellers(
            union_by_name([updated_totals, unchanged_totals]),
            ["week_start"],
            WEEKLY_TOP_N,
        )
        .join(store.read("products"), "product_id", "left")
        .select(
            "week_start", "sales_rank", "product_id", "sku", "units_sold", "revenue"
        )
    )
    # Products are never removed from a week, so the upsert overwrites all of its previous ranks.
    return {
        WEEKLY_SALES: upsert_rows(updated_totals, WEEKLY_KEY),
        WEEKLY_BEST_SELLERS: upsert_rows(rankings, ["week_start", "sales_rank"]),
    }
