"""Shared filters, aggregations and rankings for sales reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.money import line_total, money_sum
from stockwright.functions.statuses import is_sold
from stockwright.functions.times import floor_div, on_days, utc_date
from stockwright.operators.layout import MONTH, filter_date_range, task_count
from stockwright.sources.scratch import materialize

# Date ranges are decomposed into aligned blocks of days. Block size grows by this factor per level.
_BLOCK_RATIO = 8
_BLOCK_DAYS = [_BLOCK_RATIO**level for level in range(4)]


def sold_lines(
    orders: DataFrame, order_items: DataFrame, *order_columns: Column | str
) -> DataFrame:
    """Return the lines of paid, shipped or delivered orders, with the given order columns."""
    return order_items.join(
        orders.where(is_sold()).select("order_id", *order_columns), "order_id"
    )


def _prune_to_date_range(
    orders: DataFrame, items: DataFrame, first: date, last: date
) -> list[DataFrame]:
    """Prune the scans of orders and order lines to a UTC date range.

    Lines that are not partitioned by month are filtered to the id range of the matching orders.
    Ids increase with arrival time, so this also skips most of their files.
    """

    def filter_by_date(df: DataFrame) -> DataFrame:
        if MONTH in df.columns:
            return filter_date_range(df, "created_at", first, last)
        return df.where(on_days("created_at", first, last))

    orders = filter_by_date(orders)
    if MONTH in items.columns:
        return [orders, filter_by_date(items)]
    # Spark would merge min and max into one struct, whose fields are not pushed down to the scan.
    order_ids = orders.select("order_id").dropna()
    min_id, max_id = (
        order_ids.orderBy(direction("order_id")).limit(1).scalar()
        for direction in (F.asc, F.desc)
    )
    return [orders, items.where(F.col("order_id").between(min_id, max_id))]


def line_sales_aggregates() -> list[Column]:
    """Return aggregates over order lines: `units_sold` and `revenue` at purchase prices."""
    return [
        F.sum("quantity").alias("units_sold"),
        money_sum(line_total()).alias("revenue"),
    ]


def sales_rollup_aggregates() -> list[Column]:
    """Return aggregates that roll up existing `units_sold` and `revenue` columns."""
    return [
        F.sum("units_sold").alias("units_sold"),
        money_sum("revenue").alias("revenue"),
    ]


def best_seller_sort_keys() -> list[Column]:
    """Return ascending sort keys for most units, then highest revenue, then lowest product id."""
    return [-F.col("units_sold"), -F.col("revenue"), F.col("product_id")]


def top_sellers(sales: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the top `limit` rows per group with their `sales_rank`.

    Spark applies the limit in every task before the shuffle, so no task gets a whole group.
    """
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*best_seller_sort_keys())
    )
    return sales.withColumn("sales_rank", rank).where(F.col("sales_rank") <= limit)


def best_sellers(
    orders: DataFrame,
    order_items: DataFrame,
    products: DataFrame,
    start: date,
    end: date,
    limit: int,
) -> DataFrame:
    """Return the top `limit` products by units sold from `start` to `end` (UTC, inclusive)."""
    if start is None or end is None or limit is None:
        raise errors.RequestRejectedError(
            errors.INVALID_ARGUMENT, "start date, end date and limit must not be NULL"
        )
    if start > end:
        raise errors.RequestRejectedError(
            errors.INVALID_ARGUMENT, f"start date {start} is after end date {end}"
        )
    if limit < 1:
        raise errors.RequestRejectedError(
            errors.INVALID_ARGUMENT, f"limit must be at least 1, got {limit}"
        )

    rank = (
        F.row_number()
        .over(Window.orderBy(*best_seller_sort_keys()))
        .alias("sales_rank")
    )
    # The second sort and limit restore the order after the join and bound the rows to be ranked.
    return (
        sold_lines(*_prune_to_date_range(orders, order_items, start, end))
        .groupBy("product_id")
        .agg(*line_sales_aggregates())
        .orderBy(*best_seller_sort_keys())
        .limit(limit)
        .join(products.select("product_id", "sku", "name"), "product_id", "left")
        .orderBy(*best_seller_sort_keys())
        .limit(limit)
        .select(rank, "product_id", "sku", "name", "units_sold", "revenue")
    )


def sales_per_day(
    orders: DataFrame,
    order_items: DataFrame,
    num_partitions: int | None = None,
    by_range: bool = False,
) -> DataFrame:
    """Aggregate units, revenue and distinct orders per UTC `sales_date` and product.

    There are nearly as many groups as lines, so map-side aggregation saves little and uses a lot
    of memory. If `num_partitions` is set, lines are first repartitioned by day and product (by
    hash, or by range if `by_range`), so the aggregation needs no further shuffle.
    """
    group_keys = ["sales_date", "product_id"]
    lines = sold_lines(orders, order_items, utc_date("created_at").alias("sales_date"))
    if num_partitions:
        repartition = lines.repartitionByRange if by_range else lines.repartition
        lines = repartition(num_partitions, *group_keys)
    order_count = F.count_distinct("order_id").alias("order_count")
    return lines.groupBy(group_keys).agg(*line_sales_aggregates(), order_count)


def sales_per_range(
    ranges: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Aggregate units and revenue per product for many distinct date ranges (start, end) at once.

    Each range is decomposed into a few aligned blocks of days. Sales are aggregated once per
    required block and then equi-joined to the ranges, so the lines are scanned once and a long
    range costs little more than a short one.

    Each stage's partition count is based on its row count. After the daily aggregation no product
    has many rows, so later aggregations run on data partitioned by product alone.
    """
    blocks = materialize(_covering_blocks(ranges))
    min_date, max_date = blocks.agg(F.min("start"), F.max("end")).first()
    epoch_day = F.unix_date(utc_date("created_at"))
    filtered_orders = orders.where(
        on_days("created_at", min_date, max_date) if min_date else F.lit(False)
    )
    num_partitions = task_count(orders.sparkSession, order_items.count())
    block_keys = ["block_days", "block"]
    block_sales = materialize(
        sold_lines(filtered_orders, order_items, epoch_day.alias("day"))
        .repartition(num_partitions, "day", "product_id")
        .groupBy("day", "product_id")
        .agg(*line_sales_aggregates())
        .repartition(num_partitions, "product_id")
        .withColumn("block_days", F.explode(F.lit(_BLOCK_DAYS)))
        .withColumn("block", floor_div(F.col("day"), F.col("block_days")))
        .join(blocks, block_keys, "left_semi")
        .groupBy(*block_keys, "product_id")
        .agg(*sales_rollup_aggregates())
    )
    block_row_counts = block_sales.groupBy(block_keys).count().join(blocks, block_keys)
    joined_row_count = block_row_counts.agg(F.sum("count")).first()[0] or 0
    return (
        block_sales.repartition(
            task_count(orders.sparkSession, joined_row_count), "product_id"
        )
        .join(blocks, block_keys)
        .groupBy("start", "end", "product_id")
        .agg(*sales_rollup_aggregates())
    )


def _covering_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each range into the largest aligned blocks that exactly cover `start` to `end`."""
    start_day = F.unix_date("start")
    end_exclusive = F.unix_date("end") + 1
    block_days = F.col("block_days")
    block = F.col("block")
    is_largest = block_days == _BLOCK_DAYS[-1]

    def is_within_range(days: Column, index: Column) -> Column:
        return (index * days >= start_day) & ((index + 1) * days <= end_exclusive)

    # Days not covered by larger blocks lie within one parent block of either end of the range.
    min_block = floor_div(start_day, block_days)
    max_block = floor_div(end_exclusive, block_days)
    boundary_blocks = F.array_union(
        F.sequence(min_block, min_block + _BLOCK_RATIO),
        F.sequence(max_block - _BLOCK_RATIO, max_block),
    )
    candidates = F.when(is_largest, F.sequence(min_block, max_block)).otherwise(
        boundary_blocks
    )
    covered_by_parent = ~is_largest & is_within_range(
        block_days * _BLOCK_RATIO, floor_div(block, _BLOCK_RATIO)
    )
    return (
        ranges.withColumn("block_days", F.explode(F.lit(_BLOCK_DAYS)))
        .withColumn("block", F.explode(candidates))
        .where(is_within_range(block_days, block) & ~covered_by_parent)
    )


def units_per_product(order_items: DataFrame, *order_columns: str) -> DataFrame:
    """Return one row per order and product, with the total `units` across its lines."""
    return order_items.groupBy("order_id", "product_id", *order_columns).agg(
        F.sum("quantity").alias("units")
    )


def with_item_count(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Add `item_count`, the total units across the order's lines, or 0 if it has none.

    If the lines have `customer_id`, it is part of the join key so customer filters push down.
    """
    join_keys = [
        name for name in ("order_id", "customer_id") if name in order_items.columns
    ]
    item_counts = order_items.groupBy(join_keys).agg(
        F.sum("quantity").alias("item_count")
    )
    return orders.join(item_counts, join_keys, "left").fillna(0, ["item_count"])


def latest_order_sort_keys() -> list[Column]:
    """Return ascending sort keys that put the latest order first, breaking ties by highest id."""
    return [-F.unix_micros("created_at"), F.bitwise_not("order_id")]


def purchase_totals(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return `order_count`, `revenue` and `last_order_at` of each known customer's sold orders."""
    return (
        orders.where(is_sold())
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_count"),
            money_sum("total_amount").alias("revenue"),
            F.max("created_at").alias("last_order_at"),
        )
        .join(customers, "customer_id", "left_semi")
    )
