"""Data profiling jobs for validating a load or comparing two copies of the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import cents
from stockwright.functions.sketches import distinct_sketch
from stockwright.functions.times import utc_date
from stockwright.operators.joins import union_by_name
from stockwright.sources.schemas import STORE_SCHEMAS
from stockwright.sources.store import Store, overwrite_rows

# Fifteen hexadecimal digits are the most that always fit a signed 64-bit integer.
_CHECKSUM_DIGITS = 15


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per store table and orders per status, including invalid statuses."""
    store = Store(spark, data_dir)
    row_count = F.count("*").alias("row_count")
    table_counts = [
        store.read(table).agg(
            F.lit("table").alias("metric"), F.lit(table).alias("item"), row_count
        )
        for table in STORE_SCHEMAS
    ]
    status_counts = (
        store.read("shop_orders").groupBy(F.col("status").alias("item")).agg(row_count)
    )
    return union_by_name(
        [*table_counts, status_counts.withColumn("metric", F.lit("status"))]
    )


def lines_per_order_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by their number of lines, including orders with no lines."""
    orders, items = Store(spark, data_dir).read_all("shop_orders", "order_items")
    line_counts = items.groupBy("order_id").agg(F.count("*").alias("line_count"))
    return (
        orders.join(line_counts, "order_id", "left")
        .fillna(0, ["line_count"])
        .groupBy("line_count")
        .agg(F.count("*").alias("order_count"))
    )


def order_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order checksum per UTC day, to compare copies without transferring their rows.

    The checksum sums a prefix of each order's SHA-256, so row order and file layout do not matter.
    """
    orders = Store(spark, data_dir).read("shop_orders")
    fields = ["order_id", "customer_id", "warehouse_id", "status"]
    hash_input = F.concat_ws(
        "|", *fields, cents("total_amount"), F.unix_micros("created_at")
    )
    row_hash = F.conv(F.sha2(hash_input, 256).substr(1, _CHECKSUM_DIGITS), 16, 10).cast(
        "decimal(28,0)"
    )
    return orders.groupBy(utc_date("created_at").alias("order_date")).agg(
        F.count("*").alias("order_count"), F.sum(row_hash).alias("checksum")
    )


def approx_column_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count rows and nulls and estimate distinct values for every column, in one scan per table.

    The results are published alongside the tables as `column_statistics`.
    """
    store = Store(spark, data_dir, output_dir)
    publish_statistics(store)
    return store.read("column_statistics")


def publish_statistics(store: Store) -> None:
    statistics = union_by_name(
        _column_statistics(table, store.read(table)) for table in STORE_SCHEMAS
    )
    store.publish({"column_statistics": overwrite_rows(statistics)})


def _column_statistics(table_name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.hll_sketch_estimate(distinct_sketch(column)).alias("distinct_estimate"),
        )
        for column in df.columns
    )
    summary = df.agg(F.array(*column_stats).alias("columns"))
    return summary.select(F.lit(table_name).alias("table_name"), F.inline("columns"))
