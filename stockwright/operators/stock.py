"""Stock lookups, reservation rules and inventory updates."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.refusals import any_null, reject_when
from stockwright.functions.statuses import is_open
from stockwright.operators.joins import with_join_hint, union_by_name
from stockwright.operators.ordered import with_window_columns, running_sum
from stockwright.sources.schemas import STOCK_KEY

# Settlement account measures: units of a product, or how many times an order can still be closed.
AVAILABLE_UNITS, RESERVED_UNITS, CLOSINGS_LEFT = range(3)
# Tie-breakers: a status request sorts before a stock request with the same id.
STATUS_TIE, STOCK_TIE = range(2)

QUANTITY_COLUMNS = ["quantity_on_hand", "quantity_reserved"]


class StockTables(NamedTuple):
    """The tables required for stock lookups."""

    products: DataFrame
    warehouses: DataFrame
    inventory: DataFrame


def available_quantity() -> Column:
    return (F.col("quantity_on_hand") - F.col("quantity_reserved")).alias(
        "quantity_available"
    )


def with_stock(df: DataFrame, stock_tables: StockTables) -> DataFrame:
    """Add the price and inventory quantities for each row's product and warehouse.

    `product_active` and `warehouse_active` are null for unknown ids. Quantities default to 0 when
    there is no inventory row.
    """
    products = stock_tables.products.select(
        "product_id", "price", F.col("is_active").alias("product_active")
    )
    warehouses = stock_tables.warehouses.select(
        "warehouse_id", F.col("is_active").alias("warehouse_active")
    )
    return (
        df.join(warehouses, "warehouse_id", "left")
        .join(with_join_hint(products), "product_id", "left")
        .join(with_join_hint(stock_tables.inventory), STOCK_KEY, "left")
        .fillna(0, QUANTITY_COLUMNS)
    )


def _product_or_warehouse_error(
    is_invalid: Callable[[Column], Column], sqlstate: str, reason: str
) -> Column:
    return F.coalesce(
        *(
            reject_when(
                is_invalid(F.col(f"{entity}_active")),
                sqlstate,
                f"{entity} %s {reason}",
                f"{entity}_id",
            )
            for entity in ("product", "warehouse")
        )
    )


def unknown_reference_error() -> Column:
    """For rows from `with_stock`: the product, or else the warehouse, does not exist."""
    return _product_or_warehouse_error(F.isnull, errors.NOT_FOUND, "does not exist")


def unsaleable_error() -> Column:
    """Reject `with_stock` rows whose product or warehouse is unknown (checked first) or inactive."""
    inactive_error = _product_or_warehouse_error(
        lambda active: ~active, errors.NOT_ACTIVE, "is not active"
    )
    return F.coalesce(unknown_reference_error(), inactive_error)


def insufficient_stock_error() -> Column:
    return reject_when(
        F.col("quantity") > F.col("available_before"),
        errors.INSUFFICIENT_STOCK,
        "insufficient stock for product %s in warehouse %s: requested %s, available %s",
        *STOCK_KEY,
        "quantity",
        "available_before",
    )


def look_up(lookups: DataFrame, stock_tables: StockTables) -> DataFrame:
    """Look up stock levels for each requested product and warehouse.

    Adds `sqlstate`, `message` and the three quantities. The quantities are null for a rejected
    lookup. Inactive products and warehouses may be looked up.
    """
    rejection = F.coalesce(
        reject_when(
            any_null(*STOCK_KEY),
            errors.INVALID_ARGUMENT,
            "product id and warehouse id must not be NULL",
        ),
        unknown_reference_error(),
    )
    is_valid = F.col("refusal").isNull()
    return (
        with_stock(lookups, stock_tables)
        .withColumn("refusal", rejection)
        .withColumns({name: F.when(is_valid, F.col(name)) for name in QUANTITY_COLUMNS})
        .select(*lookups.columns, "refusal.*", *QUANTITY_COLUMNS, available_quantity())
    )


def adjust_for_prior_reservations(
    lookup_results: DataFrame, reservations: DataFrame, no_larger_than: DataFrame
) -> DataFrame:
    """Adjust `look_up` results for the `quantity` reserved by requests with lower ids."""
    reserved_units = reservations.select(
        "request_id", *STOCK_KEY, F.col("quantity").alias("taken")
    )
    timeline = with_window_columns(
        union_by_name([lookup_results, reserved_units]),
        STOCK_KEY,
        ["request_id"],
        no_larger_than=no_larger_than,
        taken_so_far=running_sum("taken"),
    )
    return (
        timeline.where(F.col("taken").isNull())
        .withColumn(
            "quantity_reserved", F.col("quantity_reserved") + F.col("taken_so_far")
        )
        .withColumn("quantity_available", available_quantity())
        .select(lookup_results.columns)
    )


def build_reservation_postings(
    lines: DataFrame, measure: int = AVAILABLE_UNITS
) -> DataFrame:
    """Build reservation postings against available or reserved units for `with_stock` lines."""
    is_debit = measure == AVAILABLE_UNITS
    units = F.col("quantity").cast("long")
    return lines.select(
        F.col("request_id").alias("turn"),
        F.lit(STOCK_TIE).cast("long").alias("tie"),
        "warehouse_id",
        F.col("product_id").alias("subject_id"),
        F.lit(measure).alias("measure"),
        (-units if is_debit else units).alias("change"),
        (available_quantity() if is_debit else F.col("quantity_reserved")).alias(
            "balance"
        ),
        F.lit(is_debit).alias("checked"),
    )


def with_accepted(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Add the `accepted` flag and the allocated quantity (`taken`) to each line.

    A line is accepted if `queues` is true and its stock request is not in `rejected`.
    """
    rejected_requests = rejected.where(F.col("tie") == STOCK_TIE).select(
        F.col("turn").alias("request_id"), F.lit(True).alias("outbid")
    )
    return (
        lines.join(rejected_requests, "request_id", "left")
        .withColumn("accepted", F.col("queues") & F.col("outbid").isNull())
        .withColumn("taken", F.when(F.col("accepted"), F.col("quantity")).otherwise(0))
        .drop("outbid")
    )


def with_available_before(
    lines: DataFrame, order_by: list[str], no_larger_than: DataFrame
) -> DataFrame:
    """Add `available_before`: the available quantity minus the units allocated to earlier lines."""
    running_totals = with_window_columns(
        lines,
        STOCK_KEY,
        order_by,
        no_larger_than=no_larger_than,
        taken_so_far=running_sum("taken"),
    )
    available_before = available_quantity() - F.col("taken_so_far") + F.col("taken")
    return running_totals.withColumn("available_before", available_before).drop(
        "taken_so_far"
    )


def apply_stock_movements(
    inventory: DataFrame, movements: DataFrame, how: str = "inner"
) -> DataFrame:
    """Apply movements and return the affected inventory rows, or all rows with `how="left"`.

    Movements may have any of `reserved_units`, `released_units` and `shipped_units`; the result
    includes their totals alongside the updated quantities.
    """
    unit_columns = ["reserved_units", "released_units", "shipped_units"]
    totals = movements.groupBy(STOCK_KEY).agg(
        *(
            F.sum(name if name in movements.columns else F.lit(0)).alias(name)
            for name in unit_columns
        )
    )
    reserved, released, shipped = map(F.col, unit_columns)
    return (
        with_join_hint(inventory)
        .join(totals, STOCK_KEY, how)
        .fillna(0, unit_columns)
        .withColumn("quantity_on_hand", F.col("quantity_on_hand") - shipped)
        .withColumn(
            "quantity_reserved",
            F.col("quantity_reserved") + reserved - released - shipped,
        )
    )


def open_demand(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Sum the units in pending and paid orders per product and warehouse as `open_quantity`."""
    return (
        order_items.join(
            orders.where(is_open()).select("order_id", "warehouse_id"), "order_id"
        )
        .groupBy(STOCK_KEY)
        .agg(F.sum("quantity").alias("open_quantity"))
    )


def reserve_open_demand(
    inventory: DataFrame, orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Set reserved quantities to open demand, raising on-hand stock where needed to cover them."""
    reserved = F.greatest("open_quantity", F.lit(0))
    on_hand = F.greatest("quantity_on_hand", reserved)
    has_changed = (on_hand != F.col("quantity_on_hand")) | (
        reserved != F.col("quantity_reserved")
    )
    return inventory.join(open_demand(orders, order_items), STOCK_KEY, "left").select(
        *STOCK_KEY,
        on_hand.alias("quantity_on_hand"),
        reserved.alias("quantity_reserved"),
        has_changed.alias("changed"),
    )


def catalogue(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Return the product catalogue with each product's `category` name, or null if unknown."""
    category_names = categories.select("category_id", F.col("name").alias("category"))
    output_columns = ["product_id", "sku", "name", "category", "price", "is_active"]
    return products.join(category_names, "category_id", "left").select(output_columns)


def with_total_stock(products: DataFrame, inventory: DataFrame) -> DataFrame:
    """Add each product's `warehouse_count` and its quantities summed over all warehouses."""
    totals = inventory.groupBy("product_id").agg(
        F.count("*").alias("warehouse_count"),
        *(F.sum(name).alias(name) for name in QUANTITY_COLUMNS),
    )
    return (
        products.join(totals, "product_id", "left")
        .fillna(0, ["warehouse_count", *QUANTITY_COLUMNS])
        .select("*", available_quantity())
    )
