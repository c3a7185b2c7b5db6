"""Jobs that fully reload the store from staged or synthetic data, or append synthetic data."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.money import MONEY_SUM, line_total, money_sum
from stockwright.functions.times import AS_OF
from stockwright.operators import staging
from stockwright.operators.generator import MIN_SIZE, DataGenerator
from stockwright.operators.joins import union_by_name
from stockwright.operators.order_intake import OrderTables
from stockwright.operators.stock import QUANTITY_COLUMNS, reserve_open_demand
from stockwright.plans.audits.profiles import publish_statistics
from stockwright.sources.schemas import STOCK_KEY, STORE_SCHEMAS, get_column_names
from stockwright.sources.store import Store, append_rows, empty_table, upsert_rows


def reload_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Fully reload the store from staged rows, publishing all eight tables atomically.

    Categories and warehouses are preserved. The other tables are rebuilt with ids starting at 1.
    Products, customers, stock counts and orders are loaded in that order, then stock is reserved
    for open orders. Rejected rows are written to `reload_quarantine`. Existing logs and derived
    tables are dropped. Returns row counts and control totals.
    """
    store = Store(spark, data_dir, output_dir)
    staged_rows, categories, warehouses = store.read_all(
        "import_rows", "categories", "warehouses"
    )
    empty_tables = {
        table: empty_table(spark, schema) for table, schema in STORE_SCHEMAS.items()
    }

    staged_products = staging.validate_products(
        staged_rows, empty_tables["products"], categories, as_of
    )
    staged_customers = staging.validate_customers(
        staged_rows, empty_tables["customers"], as_of
    )
    products = staging.accepted(staged_products).select(get_column_names("products"))
    customers = staging.accepted(staged_customers).select(get_column_names("customers"))
    staged_counts = staging.validate_stock_counts(
        staged_rows, products, warehouses, empty_tables["inventory"]
    )
    empty_order_tables = OrderTables(
        *(empty_tables[table] for table in OrderTables._fields)
    )
    staged_orders, order_tables = staging.validate_orders(
        staged_rows, customers, warehouses, products, empty_order_tables, as_of
    )
    inventory = staging.merge_counts(
        empty_tables["inventory"], staging.accepted(staged_counts)
    )

    validated = union_by_name(
        df.select("row_id", "refusal")
        for df in (staged_products, staged_customers, staged_counts, staged_orders)
    )
    tables = order_tables._asdict() | {
        "categories": categories,
        "warehouses": warehouses,
        "products": products,
        "customers": customers,
        "inventory": reserve_open_demand(
            inventory,
            order_tables.shop_orders,
            order_tables.order_items.select(get_column_names("order_items")),
        ),
        "reload_quarantine": staging.quarantined(validated, staged_rows),
    }
    store.reload(tables)
    return control_totals(store)


def control_totals(store: Store) -> DataFrame:
    """Return each table's `row_count` and the sum of its amounts, if any, as `control_total`."""
    total_exprs = {
        "products": money_sum("price"),
        "inventory": money_sum("quantity_reserved"),
        "shop_orders": money_sum("total_amount"),
        "order_items": money_sum(line_total()),
    }
    return union_by_name(
        store.read(table).agg(
            F.lit(table).alias("table_name"),
            F.count("*").alias("row_count"),
            total_exprs.get(table, F.lit(None).cast(MONEY_SUM)).alias("control_total"),
        )
        for table in STORE_SCHEMAS
    )


def generate_large_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Replace the store with consistent synthetic data, reusing its categories and warehouses.

    Generates `size` products, `size` customers and ten times as many orders. `size` defaults to the
    current product count. Output is deterministic for a given seed on any cluster. Returns the new
    orders.
    """
    store = Store(spark, data_dir, output_dir)
    tables = _create_generator(store, size, seed).tables(
        *store.read_all("categories", "warehouses")
    )
    store.reload(tables)
    return tables["shop_orders"].select(
        "order_id",
        "customer_id",
        "warehouse_id",
        "status",
        "created_at",
        "line_count",
        "total_amount",
    )


def grow_existing_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Append the rows that `generate_large_dataset` produces, with new ids, SKUs and emails.

    Existing rows are unchanged, except for inventory rows with open demand: their reserved quantity
    is set to that demand, and their on-hand quantity is raised to cover it if needed. Column
    statistics are refreshed in the same commit. Returns the full updated inventory, with quantity
    deltas for existing rows.
    """
    store = Store(spark, data_dir, output_dir)
    existing = {table: store.read(table) for table in STORE_SCHEMAS}
    generated = _create_generator(store, size, seed).additions(existing)
    rebuilt = reserve_open_demand(
        *store.read_all("inventory", "shop_orders", "order_items")
    )
    inventory_upserts = union_by_name(
        [generated.pop("inventory"), rebuilt.where("changed AND quantity_reserved > 0")]
    )
    with store.together():
        appends = {table: append_rows(df) for table, df in generated.items()}
        store.publish(
            appends | {"inventory": upsert_rows(inventory_upserts, STOCK_KEY)}
        )
        publish_statistics(store)

    previous_quantities = existing["inventory"].select(
        *STOCK_KEY, F.struct(*QUANTITY_COLUMNS).alias("before")
    )
    delta_columns = (
        (F.col(name) - F.col("before")[name]).alias(
            f"{name.removeprefix('quantity_')}_change"
        )
        for name in QUANTITY_COLUMNS
    )
    is_new = F.col("before").isNull().alias("generated")
    joined = store.read("inventory").join(previous_quantities, STOCK_KEY, "left")
    return joined.select(*STOCK_KEY, is_new, *QUANTITY_COLUMNS, *delta_columns)


def _create_generator(store: Store, size: int | None, seed: int) -> DataGenerator:
    size = store.read("products").count() if size is None else size
    return DataGenerator(store.spark, max(MIN_SIZE, size), seed)
