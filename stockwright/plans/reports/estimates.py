"""Approximate dashboard metrics that trade a small, bounded error for much lower compute cost."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.money import cents, from_cents
from stockwright.functions.sketches import distinct_sketch
from stockwright.functions.statuses import is_sold
from stockwright.functions.times import utc_month
from stockwright.operators.sales import sold_lines
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.store import Store

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the group's row count divided by this value.
_QUANTILE_ACCURACY = 2000


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct buyers per category.

    Builds one HyperLogLog sketch per category and month. The cumulative estimate merges the
    sketches of all months to date, so counting does not shuffle any customer ids.
    """
    store = Store(spark, data_dir)
    orders, items, products = store.read_all("shop_orders", "order_items", "products")
    cumulative_window = Window.partitionBy("category_id").orderBy("sales_month")
    cumulative_sketch = F.hll_union_agg("buyers").over(cumulative_window)
    return (
        sold_lines(
            orders, items, "customer_id", utc_month("created_at").alias("sales_month")
        )
        .join(products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "sales_month")
        .agg(
            F.count("*").alias("line_count"),
            distinct_sketch("customer_id").alias("buyers"),
        )
        .withColumn("buyers_estimate", F.hll_sketch_estimate("buyers"))
        .withColumn("buyers_to_date_estimate", F.hll_sketch_estimate(cumulative_sketch))
        .drop("buyers")
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sold orders' totals per warehouse and month.

    Every estimate is an actual order total rather than an interpolated value.
    """
    orders = Store(spark, data_dir).read("shop_orders")
    quantiles_in_cents = F.percentile_approx(
        cents("total_amount"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    amounts = (
        from_cents(F.col("cents")[n]).alias(name) for n, name in enumerate(_QUANTILES)
    )
    return (
        orders.where(is_sold())
        .groupBy("warehouse_id", utc_month("created_at").alias("sales_month"))
        .agg(F.count("*").alias("order_count"), quantiles_in_cents.alias("cents"))
        .select("warehouse_id", "sales_month", "order_count", *amounts)
    )


def approx_hot_stock_keys(
    spark: SparkSession, data_dir: str, one_in: int = 500
) -> DataFrame:
    """Find (product, warehouse) keys with at least 1 / `one_in` of all lookups and reservations.

    Deduplicating redelivered requests already requires a shuffle. After that, an exact count is as
    cheap as a sketch, so the estimate is exact.
    """
    counts = (
        Store(spark, data_dir)
        .read("stock_requests")
        .where(F.col("kind").isin("check", "reserve"))
        .select("request_id", *STOCK_KEY)
        .dropna()
        .distinct()
        .groupBy(STOCK_KEY)
        .agg(F.count("*").alias("request_estimate"))
    )
    total = counts.agg(F.sum("request_estimate")).scalar()
    return counts.withColumn("total_requests", total).where(
        F.col("request_estimate") * one_in >= F.col("total_requests")
    )
