"""Integrity constraints and violation checks for store tables. The underlying files enforce none."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions import text
from stockwright.functions.statuses import STATUSES
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.sources.schemas import primary_key


class ForeignKey(NamedTuple):
    """A foreign key from `column` in `table` to the id column of the same name in `parent`."""

    table: str
    column: str
    parent: str
    cascades: bool = False

    @property
    def name(self) -> str:
        return rule_name(self.table, f"{self.column}_fkey")


# Deleting an order cascades to its items and status history. All other keys restrict deletes.
FOREIGN_KEYS = (
    ForeignKey("products", "category_id", "categories"),
    ForeignKey("inventory", "product_id", "products"),
    ForeignKey("inventory", "warehouse_id", "warehouses"),
    ForeignKey("shop_orders", "customer_id", "customers"),
    ForeignKey("shop_orders", "warehouse_id", "warehouses"),
    ForeignKey("order_items", "order_id", "shop_orders", cascades=True),
    ForeignKey("order_items", "product_id", "products"),
    ForeignKey("order_status_history", "order_id", "shop_orders", cascades=True),
)

# The only nullable columns in store tables.
OPTIONAL_COLUMNS = ("description", "old_status")


def rule_name(table: str, suffix: str) -> str:
    """Return a constraint name prefixed with its table, using `orders` for `shop_orders`."""
    return f"{table.removeprefix('shop_')}_{suffix}"


def not_null_rules(table: str, columns: Iterable[str]) -> dict[str, Column]:
    return {
        rule_name(table, f"{column}_not_null"): F.col(column).isNotNull()
        for column in columns
        if column not in OPTIONAL_COLUMNS
    }


def value_rules(table: str) -> dict[str, Column]:
    """Return a table's CHECK constraints by name. A predicate that evaluates to null passes."""
    match table:
        case "categories":
            rules = {"name_not_blank": ~text.is_blank("name")}
        case "warehouses":
            rules = {
                "code_format": text.matches("code", text.WAREHOUSE_CODE_FORMAT),
                "name_not_blank": ~text.is_blank("name"),
                "country_code_format": text.matches(
                    "country_code", text.COUNTRY_CODE_FORMAT
                ),
            }
        case "products":
            rules = {
                "sku_format": text.matches("sku", text.SKU_FORMAT),
                "name_not_blank": ~text.is_blank("name"),
                "price_non_negative": F.col("price") >= 0,
            }
        case "customers":
            rules = {
                "email_format": text.matches("email", text.EMAIL_FORMAT),
                "first_name_not_blank": ~text.is_blank("first_name"),
                "last_name_not_blank": ~text.is_blank("last_name"),
            }
        case "inventory":
            on_hand = F.col("quantity_on_hand")
            reserved = F.col("quantity_reserved")
            rules = {
                "on_hand_non_negative": on_hand >= 0,
                "reserved_non_negative": reserved >= 0,
                "reserved_within_on_hand": reserved <= on_hand,
            }
        case "shop_orders":
            rules = {
                "status_valid": F.col("status").isin(*STATUSES),
                "total_amount_non_negative": F.col("total_amount") >= 0,
            }
        case "order_items":
            rules = {
                "quantity_positive": F.col("quantity") > 0,
                "unit_price_non_negative": F.col("unit_price") >= 0,
            }
        case "order_status_history":
            rules = {"status_changed": ~F.equal_null("old_status", "new_status")}
        case _:
            raise KeyError(table)
    return {rule_name(table, suffix): predicate for suffix, predicate in rules.items()}


def unique_keys(table: str, with_primary: bool = False) -> dict[str, list[Column]]:
    """Return the key expressions of a table's unique constraints, by constraint name."""
    natural_keys = {
        "categories": {"name_key": [F.lower("name")]},
        "warehouses": {"code_key": [F.col("code")]},
        "products": {"sku_key": [F.col("sku")]},
        "customers": {"email_key": [F.lower("email")]},
        "order_items": {"order_product_key": [F.col("order_id"), F.col("product_id")]},
    }
    primary_keys = (
        {"pkey": [F.col(name) for name in primary_key(table)]} if with_primary else {}
    )
    return {
        rule_name(table, suffix): key
        for suffix, key in (primary_keys | natural_keys.get(table, {})).items()
    }


def find_violations(
    df: DataFrame, rules: dict[str, Column], *columns: Column | str
) -> DataFrame:
    """Return one row per violation, with `constraint_name` and the given columns, in a single scan."""
    has_violation = F.lit(False)
    for predicate in rules.values():
        has_violation |= ~predicate
    violated_rules = F.array_compact(
        F.array(*(F.when(~predicate, name) for name, predicate in rules.items()))
    )
    return df.where(has_violation).select(
        F.explode(violated_rules).alias("constraint_name"), *columns
    )


def find_duplicate_keys(df: DataFrame, key: list[Column]) -> DataFrame:
    """Return each duplicated `key_value` with its row count and its lowest and highest row id."""
    id_column = df.columns[0]
    key_parts = {f"part_{index}": part for index, part in enumerate(key)}
    return (
        df.withColumns(key_parts)
        .dropna(subset=list(key_parts))
        .groupBy(*key_parts)
        .agg(
            F.count("*").alias("row_count"),
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
        )
        .where(F.col("row_count") > 1)
        .select(
            F.concat_ws(",", *key_parts).alias("key_value"),
            "row_count",
            "first_id",
            "last_id",
        )
    )


def with_key_taken(
    new_rows: DataFrame, existing: DataFrame, key: Column, is_valid: Column
) -> DataFrame:
    """Add `key_taken`, true if the key is in `existing` or in a valid new row with a lower `row_id`."""
    key_sources = [
        existing.select(key.alias("_key"), F.lit(True).alias("_stored")),
        new_rows.where(is_valid).select(key.alias("_key"), "row_id"),
    ]
    key_owners = (
        union_by_name(key_sources)
        .groupBy("_key")
        .agg(F.max("_stored").alias("_stored"), F.min("row_id").alias("_first"))
    )
    return (
        join_skewed_to_aggregate(new_rows.withColumn("_key", key), key_owners, "_key")
        .withColumn("key_taken", F.col("_stored") | (F.col("_first") < F.col("row_id")))
        .drop("_key", "_stored", "_first")
    )


def count_rows_per_parent(child: DataFrame, fk: ForeignKey) -> DataFrame:
    """Count child rows per parent id. Aggregating before any join avoids skew from hot keys."""
    return child.groupBy(fk.column).agg(F.count("*").alias("row_count"))


def find_orphans(child: DataFrame, parent: DataFrame, fk: ForeignKey) -> DataFrame:
    """Return each foreign key value absent from `parent` as `missing_id`, with its `row_count`."""
    return (
        count_rows_per_parent(child.where(F.col(fk.column).isNotNull()), fk)
        .join(parent, fk.column, "left_anti")
        .withColumnRenamed(fk.column, "missing_id")
    )
