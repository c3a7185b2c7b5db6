"""Jobs that ingest staged rows into the store.

Rejected rows are written unmodified to a quarantine table, with a `sqlstate` and a `message`.
Insert jobs also maintain a load log with one row per `row_id`. The log is published atomically
with the data and logged row ids are skipped, so reruns and restarts are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.times import AS_OF
from stockwright.operators import staging
from stockwright.operators.stock import QUANTITY_COLUMNS, available_quantity
from stockwright.plans.tables import build_new_order_changes, read_order_tables
from stockwright.sources.feeds import filter_unprocessed
from stockwright.sources.schemas import STOCK_KEY, get_column_names
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Change, Store, append_rows, overwrite_rows


def ingest_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert staged products, looking up categories by name and assigning ids and defaults.

    Returns the load log, with a `sqlstate` for rejected rows and the loaded values for the rest.
    """
    store = Store(spark, data_dir, output_dir)
    pending_rows = _read_pending_rows(store, "product")
    validated = staging.validate_products(
        pending_rows, *store.read_all("products", "categories"), as_of
    )
    changes = {"products": append_rows(staging.accepted(validated))}
    log_columns = ["product_id", "category_id", "price", "is_active"]
    return _publish_load(store, "product", validated, changes, log_columns)


def ingest_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert staged customers whose emails are well formed and unique (case-insensitive).

    Returns the load log, with a `sqlstate` for rejected rows and the loaded values for the rest.
    """
    store = Store(spark, data_dir, output_dir)
    validated = staging.validate_customers(
        _read_pending_rows(store, "customer"), store.read("customers"), as_of
    )
    changes = {"customers": append_rows(staging.accepted(validated))}
    return _publish_load(
        store, "customer", validated, changes, ["customer_id", "email", "created_at"]
    )


def ingest_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Insert staged orders with their lines and creation history, assigning ids in date order.

    Customers, warehouses and products are looked up by email, code and SKU respectively. Lines use
    current prices, and inventory is not modified. Returns the load log, with a `sqlstate` for
    rejected rows and the created order for the rest.
    """
    store = Store(spark, data_dir, output_dir)
    lookups = store.read_all("customers", "warehouses", "products")
    pending_rows = _read_pending_rows(store, "order")
    validated, new_orders = staging.validate_orders(
        pending_rows, *lookups, read_order_tables(store), as_of
    )
    return _publish_load(
        store,
        "order",
        validated,
        build_new_order_changes(new_orders),
        get_column_names("shop_orders"),
    )


def merge_stock_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert on-hand quantities from staged counts, rejecting counts below the reserved quantity.

    Returns the full updated inventory with the `action` applied to each row.
    """
    store = Store(spark, data_dir, output_dir)
    staged_rows, *lookups, inventory = store.read_all(
        "import_rows", "products", "warehouses", "inventory"
    )
    validated = staging.validate_stock_counts(staged_rows, *lookups, inventory)
    merged = materialize(staging.merge_counts(inventory, staging.accepted(validated)))
    rejected = staging.quarantined(validated, _read_staged_rows(store, "stock"))
    store.publish(
        {
            "inventory": overwrite_rows(merged),
            "stock_quarantine": overwrite_rows(rejected),
        }
    )
    return merged.select(*STOCK_KEY, *QUANTITY_COLUMNS, available_quantity(), "action")


def upsert_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Upsert staged products by SKU. Prices on existing order lines are unchanged.

    Returns the full updated catalogue with the `action` applied to each product.
    """
    store = Store(spark, data_dir, output_dir)
    staged_rows, products, categories = store.read_all(
        "import_rows", "products", "categories"
    )
    validated = staging.validate_product_updates(staged_rows, categories, as_of)
    merged = materialize(staging.merge_products(products, staging.accepted(validated)))
    rejected = staging.quarantined(validated, _read_staged_rows(store, "product"))
    store.publish(
        {
            "products": overwrite_rows(merged),
            "catalogue_quarantine": overwrite_rows(rejected),
        }
    )
    return merged.select(
        "product_id", "sku", "category_id", "name", "price", "is_active", "action"
    )


def _read_staged_rows(store: Store, entity: str) -> DataFrame:
    return store.read("import_rows").where(F.col("entity") == entity)


def _read_pending_rows(store: Store, entity: str) -> DataFrame:
    return filter_unprocessed(
        store, f"{entity}_load_log", _read_staged_rows(store, entity), ["row_id"]
    )


def _publish_load(
    store: Store,
    entity: str,
    validated: DataFrame,
    changes: dict[str, Change],
    log_columns: list[str],
) -> DataFrame:
    """Publish the changes with the entity's load log and quarantine rows. Return the full log."""
    log_values = (
        F.when(F.col("refusal").isNull(), F.col(name)).alias(name)
        for name in log_columns
    )
    rejected = staging.quarantined(validated, _read_staged_rows(store, entity))
    audit_changes = {
        f"{entity}_load_log": append_rows(
            validated.select("row_id", "refusal.sqlstate", *log_values)
        ),
        f"{entity}_quarantine": append_rows(rejected),
    }
    store.publish(changes | audit_changes)
    return store.read(f"{entity}_load_log")
