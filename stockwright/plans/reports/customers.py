"""Reports on customers and their orders."""

from types import EllipsisType

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import MONEY_SUM, money_sum
from stockwright.functions.statuses import is_sold
from stockwright.functions.times import floor_div, utc_month
from stockwright.operators import sales
from stockwright.operators.ordered import (
    group_sum,
    with_window_columns,
    position,
    exact_quantiles,
)
from stockwright.plans.report_store import read_order_tables_by
from stockwright.sources.feeds import prune_to_range
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store

_NUM_GRADES = 5


def customer_orders(
    spark: SparkSession, data_dir: str, customer_id: int | EllipsisType = ...
) -> DataFrame:
    """List orders with their unit counts for one or all customers, ranked newest first.

    For a single customer the rows are also sorted, and a null or unknown id raises
    `RequestRejectedError`. A customer without orders has no rows.
    """
    store = Store(spark, data_dir)
    customers, orders, items = store.read_all("customers", "shop_orders", "order_items")
    if customer_id is ...:
        return _build_order_listing(
            orders.join(customers, "customer_id", "left_semi"), items, orders
        )

    if customer_id is None:
        raise errors.RequestRejectedError(
            errors.INVALID_ARGUMENT, "customer id must not be NULL"
        )
    customer_filter = F.col("customer_id") == customer_id
    if customers.where(customer_filter).isEmpty():
        raise errors.RequestRejectedError(
            errors.NOT_FOUND, f"customer {customer_id} does not exist"
        )
    orders, items = read_order_tables_by(store, "customer_id")
    filtered_orders = orders.where(customer_filter)
    is_sorted_copy = "customer_id" in items.columns
    items = (
        items.where(customer_filter)
        if is_sorted_copy
        else prune_to_range(items, filtered_orders, "order_id")
    )
    return _build_order_listing(
        filtered_orders,
        items.join(filtered_orders, "order_id", "left_semi"),
        filtered_orders,
    ).orderBy("order_rank")


def _build_order_listing(
    orders: DataFrame, items: DataFrame, size_bound_df: DataFrame
) -> DataFrame:
    ranked = with_window_columns(
        orders,
        ["customer_id"],
        sales.latest_order_sort_keys(),
        no_larger_than=size_bound_df,
        order_rank=position(),
    )
    return sales.with_item_count(ranked, items).select(
        "customer_id",
        "order_rank",
        "order_id",
        "status",
        "total_amount",
        "item_count",
        "created_at",
    )


def typical_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the median customer by order count, breaking ties by customer id."""
    orders = Store(spark, data_dir).read("shop_orders")
    ranked = with_window_columns(
        orders.groupBy("customer_id").agg(F.count("*").alias("order_count")),
        [],
        ["order_count", "customer_id"],
        no_larger_than=orders,
        place=position(),
        customer_count=group_sum(F.lit(1)),
    )
    return ranked.where(
        F.col("place") == floor_div(F.col("customer_count"), 2) + 1
    ).drop("place")


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    A score is 1 plus the number of quintile boundaries that the value strictly exceeds, so equal
    values get equal scores.
    """
    customers, orders = Store(spark, data_dir).read_all("customers", "shop_orders")
    buyers = materialize(sales.purchase_totals(customers, orders))
    rfm_metrics = {
        "recency_score": F.unix_micros("last_order_at").cast(MONEY_SUM),
        "frequency_score": F.col("order_count").cast(MONEY_SUM),
        "spend_score": F.col("revenue"),
    }
    values = buyers.withColumns(rfm_metrics).unpivot(
        [], list(rfm_metrics), "score", "value"
    )
    quintiles = {f"fifth_{n}": (n, _NUM_GRADES) for n in range(1, _NUM_GRADES)}
    boundaries = {
        row.score: row
        for row in exact_quantiles(values, ["score"], "value", **quintiles).collect()
    }

    def compute_score(name: str) -> Column:
        exceeded = (
            (rfm_metrics[name] > boundaries[name][quintile]).cast("int")
            for quintile in quintiles
        )
        return sum(exceeded, F.lit(1)) if boundaries else F.lit(1)

    return buyers.withColumns({name: compute_score(name) for name in rfm_metrics})


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by month of first purchase."""
    orders = Store(spark, data_dir).read("shop_orders")
    # Both windows run over monthly aggregates, so a partition has at most one row per month.
    cohort_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        orders.where(is_sold())
        .groupBy("customer_id", utc_month("created_at").alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            money_sum("revenue").alias("revenue"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
            "revenue",
        )
    )
