"""Delete jobs that enforce foreign keys: CASCADE for references to orders, otherwise RESTRICT."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.statuses import CANCELLED
from stockwright.functions.times import timestamp_literal
from stockwright.operators import edits
from stockwright.operators.constraints import FOREIGN_KEYS, count_rows_per_parent
from stockwright.operators.joins import union_by_name
from stockwright.sources.schemas import id_column
from stockwright.sources.store import Store, overwrite_rows


def plan_restricted_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the references that block deleting each category, product, warehouse and customer.

    Deletable rows have a `blocking_rows` count of 0 and a null `sqlstate`.
    """
    store = Store(spark, data_dir)
    parent_tables = sorted({key.parent for key in FOREIGN_KEYS if not key.cascades})
    return union_by_name(
        _find_blocking_references(store, parent) for parent in parent_tables
    )


def _find_blocking_references(store: Store, parent: str) -> DataFrame:
    foreign_keys = {
        key.table: key
        for key in FOREIGN_KEYS
        if key.parent == parent and not key.cascades
    }
    parent_rows = store.read(parent).select(id_column(parent))
    for table, key in foreign_keys.items():
        child_counts = count_rows_per_parent(store.read(table), key).withColumnRenamed(
            "row_count", table
        )
        parent_rows = parent_rows.join(child_counts, key.column, "left")
    blocking_count = sum(F.coalesce(table, F.lit(0)) for table in foreign_keys)
    blocking_tables = F.concat_ws(
        ",", *(F.when(F.col(table) > 0, table) for table in sorted(foreign_keys))
    )
    return parent_rows.select(
        F.lit(parent).alias("table_name"),
        F.col(id_column(parent)).alias("row_id"),
        blocking_count.alias("blocking_rows"),
        F.when(blocking_count > 0, blocking_tables).alias("blocked_by"),
        F.when(blocking_count > 0, errors.RESTRICT_VIOLATION).alias("sqlstate"),
    )


def purge_cancelled_orders(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: datetime = datetime(2026, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Delete cancelled orders created earlier than `before`, cascading to their lines and history.

    The three tables are rewritten and published atomically. Returns one row per deleted row.
    """
    store = Store(spark, data_dir, output_dir)
    should_purge = (F.col("status") == CANCELLED) & (
        F.col("created_at") < timestamp_literal(before)
    )
    deleted = _cascade_delete(
        store, "shop_orders", store.read("shop_orders").where(should_purge)
    )
    return union_by_name(
        df.select(F.lit(table), id_column(table), "order_id").toDF(
            "table_name", "row_id", "order_id"
        )
        for table, df in deleted.items()
    )


def delete_inactive_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete inactive products that are not referenced by inventory or order lines.

    Returns all inactive products, with the blocking foreign key for those that were not deleted.
    """
    store = Store(spark, data_dir, output_dir)
    inactive = (
        store.read("products").where(~F.col("is_active")).select("product_id", "sku")
    )
    validated = edits.validate_deletes("products", inactive, store.read)
    _cascade_delete(store, "products", validated.where(F.col("refusal").isNull()))
    return validated.select("product_id", "sku", "refusal.*").withColumnRenamed(
        "message", "constraint_name"
    )


def _cascade_delete(
    store: Store, table: str, target_rows: DataFrame
) -> dict[str, DataFrame]:
    """Delete the target rows and their child rows, publish, and return deleted rows by table."""
    deleted = edits.cascade_deletes(table, target_rows, store.read)
    remaining = edits.get_remaining_rows(table, target_rows, store.read)
    store.publish({name: overwrite_rows(df) for name, df in remaining.items()})
    return deleted
