"""Sales reports. Include paid, shipped and delivered orders, at the prices stored on their lines."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import MONEY_SUM, money_or_zero
from stockwright.functions.times import utc_month
from stockwright.operators import sales
from stockwright.operators.ordered import (
    lead,
    group_sum,
    with_window_columns,
    position,
    lag,
    running_sum,
)
from stockwright.plans.report_store import read_order_tables_by
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store


def best_selling_products(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2026, 1, 1),
    end: date = date(2026, 6, 30),
    limit: int = 10,
) -> DataFrame:
    """Rank the top products by units sold between the UTC dates `start` and `end`.

    Ties are broken by higher revenue, then by lower product id. Products missing from the
    catalogue are still ranked. Raises `RequestRejectedError` for a missing argument, a reversed
    date range or a limit below 1. After `build_report_store`, files outside the range are pruned.
    """
    store = Store(spark, data_dir)
    orders, items = read_order_tables_by(store, "created_at")
    return sales.best_sellers(orders, items, store.read("products"), start, end, limit)


def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month, warehouse and category, with all subtotals and the grand total.

    Rolled-up dimensions are null. An order that spans several categories is counted once in their
    subtotal. Lines with unknown products are excluded.
    """
    store = Store(spark, data_dir)
    orders, items, products = store.read_all("shop_orders", "order_items", "products")
    month = utc_month("created_at").alias("sales_month")
    lines = items.join(products.select("product_id", "category_id"), "product_id")

    # An order has one month and one warehouse, so order counts are additive across both. Only the
    # category needs a subtotal at the order grain, which keeps the input to the cube small.
    order_grain = ["sales_month", "warehouse_id", "order_id"]
    preaggregated = (
        sales.sold_lines(orders, lines, month, "warehouse_id")
        .groupingSets(
            [[*order_grain, "category_id"], order_grain], *order_grain, "category_id"
        )
        .agg(*sales.line_sales_aggregates())
        .groupBy("sales_month", "warehouse_id", "category_id")
        .agg(*sales.sales_rollup_aggregates(), F.count("*").alias("order_count"))
    )
    grouping_sets = [
        ["sales_month", "warehouse_id"],
        ["sales_month"],
        ["warehouse_id"],
        [],
    ]
    return preaggregated.groupingSets(
        [[*columns, "category_id"] for columns in grouping_sets],
        "sales_month",
        "warehouse_id",
        "category_id",
    ).agg(*sales.sales_rollup_aggregates(), F.sum("order_count").alias("order_count"))


def monthly_category_best_sellers(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Rank the best sellers per category and month, with each product's previous-month rank.

    `previous_rank` may exceed the limit, and is null if the product had no sales that month.
    """
    store = Store(spark, data_dir)
    orders, items, products = store.read_all("shop_orders", "order_items", "products")
    monthly_sales = materialize(
        sales.sold_lines(orders, items, utc_month("created_at").alias("sales_month"))
        .groupBy("sales_month", "product_id")
        .agg(*sales.line_sales_aggregates())
        .join(products.select("product_id", "category_id"), "product_id")
    )
    partition_columns = ["sales_month", "category_id"]
    ranked = with_window_columns(
        monthly_sales,
        partition_columns,
        sales.best_seller_sort_keys(),
        sales_rank=position(),
    )
    previous_ranks = ranked.select(
        F.add_months("sales_month", 1).alias("sales_month"),
        "product_id",
        F.col("sales_rank").alias("previous_rank"),
    )
    return (
        sales.top_sellers(monthly_sales, partition_columns, limit)
        .withColumn("sales_rank", F.col("sales_rank").cast("long"))
        .join(previous_ranks, ["sales_month", "product_id"], "left")
        .select(
            *partition_columns,
            "sales_rank",
            "product_id",
            "units_sold",
            "revenue",
            "previous_rank"
        )
    )


def product_abc_classes(
    spark: SparkSession, data_dir: str, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Classify products by cumulative revenue share (ABC analysis) to prioritize stock control.

    A product is in class A if higher-ranked products account for less than `a_percent` of total
    positive revenue, or in B if less than `b_percent`. All other products, including those
    without positive revenue, are in C.
    """
    store = Store(spark, data_dir)
    orders, items, products = store.read_all("shop_orders", "order_items", "products")
    product_sales = (
        sales.sold_lines(orders, items)
        .groupBy("product_id")
        .agg(*sales.line_sales_aggregates())
    )
    revenues = products.join(product_sales, "product_id", "left").select(
        "product_id", money_or_zero("revenue").alias("revenue")
    )
    has_revenue = F.col("revenue") > 0
    ranked = with_window_columns(
        revenues,
        [],
        [-F.col("revenue"), "product_id"],
        no_larger_than=products,
        revenue_rank=position(),
        so_far=running_sum("revenue"),
        total=group_sum(F.when(has_revenue, F.col("revenue"))),
    )
    scaled_prior_revenue = (F.col("so_far") - F.col("revenue")) * 100
    abc_class = (
        F.when(has_revenue & (scaled_prior_revenue < F.col("total") * a_percent), "A")
        .when(has_revenue & (scaled_prior_revenue < F.col("total") * b_percent), "B")
        .otherwise("C")
    )
    share = F.when(
        has_revenue, F.col("so_far").cast("double") / F.col("total").cast("double")
    )
    return ranked.select(
        "product_id",
        "revenue",
        "revenue_rank",
        share.alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each product's price periods from order lines and compare with its current list price.

    A period is a run of consecutive lines with the same price, regardless of order status. It is
    valid until the next period starts.
    """
    store = Store(spark, data_dir)
    orders, items, products = store.read_all("shop_orders", "order_items", "products")
    dated_items = items.join(orders, "order_id")
    lines = with_window_columns(
        dated_items.select("product_id", "created_at", "order_item_id", "unit_price"),
        ["product_id"],
        ["created_at", "order_item_id"],
        no_larger_than=items,
        line_no=position(),
        price_before=lag("unit_price"),
        all_lines=group_sum(F.lit(1)),
    )
    period_starts = materialize(
        lines.where(~F.equal_null("unit_price", "price_before"))
    )
    periods = with_window_columns(
        period_starts,
        ["product_id"],
        ["line_no"],
        period_no=position(),
        valid_to=lead("created_at"),
        next_line_no=lead("line_no"),
    )
    line_count = F.coalesce("next_line_no", F.col("all_lines") + 1) - F.col("line_no")
    return periods.join(
        products.select("product_id", "price"), "product_id", "left"
    ).select(
        "product_id",
        "period_no",
        "unit_price",
        F.col("created_at").alias("valid_from"),
        "valid_to",
        line_count.alias("line_count"),
        (F.col("price") - F.col("unit_price"))
        .cast(MONEY_SUM)
        .alias("change_to_current"),
    )
