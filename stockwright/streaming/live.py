"""Stream both request feeds into the store and update the summaries with every batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import money_or_zero
from stockwright.operators import stock
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.plans import summaries
from stockwright.plans.serving.mixed import process_mixed_requests
from stockwright.sources.schemas import get_column_names
from stockwright.sources.store import Store, append_rows
from stockwright.streaming.runner import Changes, Stream

STOCK_SUMMARY = "stock_summary"
# Tracks the history rows written by this stream.
_STREAM_HISTORY_TABLE = "live_history_rows"
_REQUEST_TABLES = ("stock_requests", "status_requests")


def stream_live_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process incoming reservations, orders and status changes, keeping the summaries in sync.

    Each batch contains all new rows from both feeds and is processed as in `replay_mixed_requests`,
    except that an order can change status as soon as it exists. `stock_summary` and `daily_sales`
    are published with every batch and also reflect writes by other jobs between runs. Returns each
    product's stock, open units, sales and the number of history rows this stream wrote for its
    orders.
    """
    store = Store(spark, data_dir, output_dir)
    stream = Stream(store, "live_store")
    requests = union_by_name(
        stream.read(feed).withColumn("feed", F.lit(feed)) for feed in _REQUEST_TABLES
    )
    stream.publish_batches(requests, _process_batch, follow_up=_build_summaries)
    return _build_overview(store)


def _process_batch(store: Store, batch: DataFrame) -> Changes:
    feeds = (
        batch.where(F.col("feed") == feed).select(get_column_names(feed))
        for feed in _REQUEST_TABLES
    )
    changes = process_mixed_requests(store, *feeds, sees_new_orders=True)
    new_history = changes["order_status_history"].rows.select("history_id", "order_id")
    return changes | {_STREAM_HISTORY_TABLE: append_rows(new_history)}


def _build_summaries(store: Store) -> Changes:
    totals = summaries.refresh_product_totals(
        store, STOCK_SUMMARY, summaries.stock_measures()
    )
    return totals | summaries.refresh_daily_sales_changes(store)


def _build_overview(store: Store) -> DataFrame:
    orders, items = store.read_all("shop_orders", "order_items")
    history_counts = (
        store.read(_STREAM_HISTORY_TABLE)
        .groupBy("order_id")
        .agg(F.count("*").alias("history_rows"))
    )
    items_with_counts = join_skewed_to_aggregate(
        items, history_counts, "order_id", "inner"
    )
    metric_dfs = [
        stock.open_demand(orders, items),
        store.read(summaries.DAILY_SALES_TABLE),
        items_with_counts.select("order_id", "product_id", "history_rows").distinct(),
    ]
    totals = (
        union_by_name(metric_dfs)
        .groupBy("product_id")
        .agg(
            F.sum("open_quantity").alias("open_units"),
            F.sum("units_sold").alias("units_sold"),
            F.sum("revenue").alias("revenue"),
            F.sum("history_rows").alias("new_history_rows"),
        )
    )
    product_totals = summaries.listed_products(store, STOCK_SUMMARY).join(
        totals, "product_id", "left"
    )
    overview = product_totals.fillna(
        0, ["open_units", "units_sold", "new_history_rows"]
    )
    return overview.withColumn("revenue", money_or_zero("revenue"))
