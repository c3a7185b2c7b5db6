"""Stock reports. Available stock is always the quantity on hand minus the quantity reserved."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.money import money_sum
from stockwright.functions.statuses import is_open
from stockwright.functions.times import AS_OF, timestamp_literal
from stockwright.operators import sales, stock
from stockwright.operators.roster import IndexedTable
from stockwright.plans.tables import read_stock_tables
from stockwright.plans.views import SUMMARY_VIEW
from stockwright.sources.feeds import select_requests_by_kind
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.store import Store


def product_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stock lookups against stored inventory, distinguishing unknown ids from zero stock.

    Quantities are zero for a product that a known warehouse does not stock. A missing or unknown
    id returns a `sqlstate` and a `message` instead.
    """
    store = Store(spark, data_dir)
    lookups = select_requests_by_kind(store.read("stock_requests"), "check")
    return stock.look_up(lookups, read_stock_tables(store)).drop(
        "requested_at", *STOCK_KEY
    )


def product_inventory_summary(
    spark: SparkSession,
    data_dir: str,
    product_id: int | None = None,
    sku: str | None = None,
    category: str | None = None,
) -> DataFrame:
    """Return each product with its category and its total stock across all warehouses.

    The unfiltered summary is also registered as the temporary view `product_inventory_summary`.
    If a filter is given, only the inventory rows of matching products are aggregated.
    """
    store = Store(spark, data_dir)
    products, categories, inventory = store.read_all(
        "products", "categories", "inventory"
    )
    catalogue = stock.catalogue(products, categories)
    summary = stock.with_total_stock(catalogue, inventory)
    summary.createOrReplaceTempView(SUMMARY_VIEW)

    filter_values = {"product_id": product_id, "sku": sku, "category": category}
    filters = [
        F.col(name) == value
        for name, value in filter_values.items()
        if value is not None
    ]
    if not filters:
        return summary
    for condition in filters:
        catalogue = catalogue.where(condition)
    return stock.with_total_stock(
        catalogue, inventory.join(catalogue, "product_id", "left_semi")
    )


def stock_cover(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 28
) -> DataFrame:
    """Compute days of cover for available stock, based on the sales rate over the last `days`.

    `shortfall_units` is the extra stock needed to repeat those sales. Includes only active
    products in active warehouses with sales in that period.
    """
    store = Store(spark, data_dir)
    orders, items = store.read_all("shop_orders", "order_items")
    created_at = F.col("created_at")
    recent_orders = orders.where(
        (created_at >= timestamp_literal(as_of - timedelta(days)))
        & (created_at < timestamp_literal(as_of))
    )
    recent_sales = (
        sales.sold_lines(recent_orders, items, "warehouse_id")
        .groupBy(STOCK_KEY)
        .agg(F.sum("quantity").alias("units_sold"))
        .where(F.col("units_sold") > 0)
    )
    available = F.greatest(stock.available_quantity(), F.lit(0))
    return (
        stock.with_stock(recent_sales, read_stock_tables(store))
        .where(F.col("product_active") & F.col("warehouse_active"))
        .select(
            *STOCK_KEY,
            "units_sold",
            available.alias("quantity_available"),
            (days * available / F.col("units_sold")).alias("days_of_cover"),
            F.greatest(F.col("units_sold") - available, F.lit(0)).alias(
                "shortfall_units"
            ),
        )
    )


def plan_stock_transfers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 28,
    periods: int = 3,
) -> DataFrame:
    """Plan transfers so each warehouse can cover `periods` times its sales over the last `days`.

    Per product, the largest shortfall is filled first, starting from the largest surplus, with
    ties broken by lower warehouse id. Any remaining shortfall has a null `from_warehouse_id` and
    must be purchased. Includes only active products and warehouses.
    """
    stock_tables = read_stock_tables(Store(spark, data_dir))
    active_stock = _active_warehouse_stock(
        stock_tables.inventory, stock_tables.warehouses
    )
    active_stock = active_stock.join(
        stock_tables.products.where("is_active"), "product_id", "left_semi"
    )
    recent_sales = stock_cover(spark, data_dir, as_of, days).select(
        *STOCK_KEY, "units_sold"
    )
    shortfall = periods * F.coalesce("units_sold", F.lit(0)) - F.greatest(
        "quantity_available", F.lit(0)
    )

    # Take separate running totals of shortfalls and surpluses; each interval between consecutive
    # endpoints is one transfer. Window partitions are bounded: a product has one row per warehouse.
    product_window = Window.partitionBy("product_id")
    largest_first_window = product_window.orderBy(F.abs("lack").desc(), "warehouse_id")
    end_desc_window = product_window.orderBy(F.desc("end"))
    is_shortfall = F.col("lack") > 0

    def running_total(condition: Column) -> Column:
        return F.when(
            condition,
            F.sum(F.when(condition, F.abs("lack"))).over(largest_first_window),
        )

    def interval_warehouse_id(condition: Column) -> Column:
        return F.min_by("warehouse_id", F.when(condition, F.col("end"))).over(
            end_desc_window
        )

    transfers = (
        active_stock.join(recent_sales, STOCK_KEY, "full")
        .withColumn("lack", shortfall)
        .where(F.col("lack") != 0)
        .withColumn(
            "end", F.coalesce(running_total(is_shortfall), running_total(~is_shortfall))
        )
        .withColumns(
            {
                "to_warehouse_id": interval_warehouse_id(is_shortfall),
                "from_warehouse_id": interval_warehouse_id(~is_shortfall),
                "quantity": F.col("end")
                - F.lead("end", default=0).over(end_desc_window),
            }
        )
        .where(F.col("to_warehouse_id").isNotNull() & (F.col("quantity") > 0))
    )
    destination_key = ["product_id", "to_warehouse_id"]
    draw_no = (
        F.row_number()
        .over(Window.partitionBy(destination_key).orderBy("end"))
        .alias("draw_no")
    )
    return transfers.select(*destination_key, draw_no, "from_warehouse_id", "quantity")


def inventory_valuation(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, idle_days: int = 180
) -> DataFrame:
    """Value on-hand, reserved and idle stock at list prices, per warehouse and category.

    Stock is idle if its warehouse has not sold the product for `idle_days`.
    """
    store = Store(spark, data_dir)
    inventory, products, orders, items = store.read_all(
        "inventory", "products", "shop_orders", "order_items"
    )
    recent_orders = orders.where(
        F.col("created_at") >= timestamp_literal(as_of - timedelta(idle_days))
    )
    recently_sold_keys = (
        sales.sold_lines(recent_orders, items, "warehouse_id")
        .select(STOCK_KEY)
        .distinct()
    )
    on_hand_value = F.col("quantity_on_hand") * F.col("price")
    return (
        inventory.join(products, "product_id")
        .join(recently_sold_keys.withColumn("moving", F.lit(True)), STOCK_KEY, "left")
        .groupBy("warehouse_id", "category_id")
        .agg(
            F.count("*").alias("product_count"),
            money_sum(on_hand_value).alias("on_hand_value"),
            money_sum(F.col("quantity_reserved") * F.col("price")).alias(
                "reserved_value"
            ),
            money_sum(F.when(F.col("moving").isNull(), on_hand_value)).alias(
                "idle_value"
            ),
        )
    )


def _active_warehouse_stock(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    active_inventory = inventory.join(
        warehouses.where("is_active"), "warehouse_id", "left_semi"
    )
    return active_inventory.select(*STOCK_KEY, stock.available_quantity())


def assortment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the active products each active warehouse cannot supply, with availability elsewhere.

    `gap` is 'not_stocked' if there is no inventory row and 'sold_out' otherwise. The best source
    is the active warehouse with the most available stock, with ties broken by lower id.
    """
    products, warehouses, inventory = read_stock_tables(Store(spark, data_dir))
    active_stock = _active_warehouse_stock(inventory, warehouses)
    available = F.col("quantity_available")
    # A warehouse with a gap has no available stock, so it is never counted as its own source.
    sources = (
        active_stock.where(available > 0)
        .groupBy("product_id")
        .agg(
            F.sum(available).alias("available_elsewhere"),
            F.min_by("warehouse_id", F.struct(-available, "warehouse_id")).alias(
                "best_source_id"
            ),
        )
    )
    active_products = products.where("is_active").select("product_id")
    return (
        IndexedTable(warehouses.where("is_active").select("warehouse_id"))
        .repeat(active_products.join(sources, "product_id", "left"))
        .join(active_stock, STOCK_KEY, "left")
        .where(available.isNull() | (available <= 0))
        .select(
            *STOCK_KEY,
            F.when(available.isNull(), "not_stocked")
            .otherwise("sold_out")
            .alias("gap"),
            F.coalesce("available_elsewhere", F.lit(0)).alias("available_elsewhere"),
            "best_source_id",
        )
    )


def alternative_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each open order with lines, find the other active warehouses that could ship it in full.

    Each order is checked against stored inventory independently; orders do not compete for stock.
    """
    store = Store(spark, data_dir)
    orders, items, inventory, warehouses = store.read_all(
        "shop_orders", "order_items", "inventory", "warehouses"
    )
    open_orders = orders.where(is_open()).select("order_id", "warehouse_id")
    requirements = sales.units_per_product(
        items.join(open_orders, "order_id"), "warehouse_id"
    )
    active_stock = _active_warehouse_stock(inventory, warehouses)
    fulfillable_counts = (
        requirements.join(
            active_stock.withColumnRenamed("warehouse_id", "other_id"), "product_id"
        )
        .where(F.col("other_id") != F.col("warehouse_id"))
        .where(F.col("quantity_available") >= F.col("units"))
        .groupBy("order_id", "other_id")
        .agg(F.count("*").alias("product_count"))
    )
    required_counts = requirements.groupBy("order_id", "warehouse_id").agg(
        F.count("*").alias("product_count")
    )
    return (
        required_counts.join(fulfillable_counts, ["order_id", "product_count"], "left")
        .groupBy("order_id", "warehouse_id")
        .agg(
            F.count("other_id").alias("alternative_count"),
            F.min("other_id").alias("first_alternative_id"),
        )
    )
