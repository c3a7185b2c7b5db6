"""Read-optimized copies and exports of orders. Sorted files enable data skipping."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.json import to_json_string
from stockwright.functions.money import money_sum
from stockwright.functions.times import utc_date
from stockwright.operators import layout, sales
from stockwright.operators.web_responses import order_document
from stockwright.sources.store import Store, append_rows, overwrite_rows

ORDERS_BY_DATE = "orders_by_date"
ORDERS_BY_CUSTOMER = "orders_by_customer"
ORDERS_JSON = "orders_json"


def cluster_orders_by_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write orders to `orders_by_date`, partitioned by month and sorted by creation time.

    Returns a summary per UTC day, computed from the written table.
    """
    store = Store(spark, data_dir, output_dir)
    orders = layout.by_month(store.read("shop_orders"), "created_at", "order_id")
    store.publish({ORDERS_BY_DATE: overwrite_rows(orders, partition_by=[layout.MONTH])})
    return (
        store.read(ORDERS_BY_DATE)
        .groupBy(utc_date("created_at").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("total_amount"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
        )
    )


def append_orders_by_date(
    spark: SparkSession, store_dir: str, orders: DataFrame
) -> None:
    """Append to `orders_by_date` in the same layout. Late orders go to their month's partition."""
    partitioned_orders = layout.by_month(orders, "created_at", "order_id")
    Store(spark, store_dir, store_dir).publish(
        {ORDERS_BY_DATE: append_rows(partitioned_orders, partition_by=[layout.MONTH])}
    )


def read_orders_by_date(
    spark: SparkSession, store_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Read a UTC date range from `orders_by_date`, pruning other partitions and row groups."""
    clustered_orders = Store(spark, store_dir).read(ORDERS_BY_DATE)
    return layout.filter_date_range(
        clustered_orders, "created_at", start_date, end_date
    )


def cluster_orders_by_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 20,
) -> DataFrame:
    """Write orders to `orders_by_customer`, sorted by customer.

    This lets a filter on `customer_id` skip other customers' files and row groups. Returns each
    customer's first page of orders, newest first, read from the written table.
    """
    store = Store(spark, data_dir, output_dir)
    orders = layout.clustered(store.read("shop_orders"), "customer_id", "order_id")
    store.publish({ORDERS_BY_CUSTOMER: overwrite_rows(orders)})

    clustered_orders = store.read(ORDERS_BY_CUSTOMER)
    # Spark pushes down the rank limit, so each task shuffles at most one page per customer.
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(*sales.latest_order_sort_keys())
    )
    order_counts = clustered_orders.groupBy("customer_id").agg(
        F.count("*").alias("customer_order_count")
    )
    order_columns = ["order_id", "status", "total_amount", "created_at"]
    return (
        clustered_orders.select("customer_id", rank.alias("order_rank"), *order_columns)
        .where(F.col("order_rank") <= page_size)
        .join(order_counts, "customer_id")
    )


def export_orders_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all orders as JSON Lines with camelCase keys, string amounts and UTC timestamps.

    Publishes to `orders_json`, overwriting any previous export. Returns the exported documents.
    """
    store = Store(spark, data_dir, output_dir)
    orders = sales.with_item_count(*store.read_all("shop_orders", "order_items"))
    json_lines = orders.select(
        to_json_string(order_document("customer_id")).alias("value")
    )
    store.publish({ORDERS_JSON: overwrite_rows(json_lines, file_format="text")})
    return store.read(ORDERS_JSON).select(
        F.get_json_object("value", "$.orderId").cast("long").alias("order_id"),
        F.col("value").alias("document"),
    )
