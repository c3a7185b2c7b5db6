"""Validate staged rows before loading. Rows reference each other and the store by natural keys.

Every `validate_` function returns a materialized table with one row per staged row of its entity:
the `refusal` (null if the row is accepted) and the values to load, with defaults applied. Each row
is validated as if all accepted rows with a lower row_id had already been loaded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions import text
from stockwright.functions.money import MONEY, is_in_money_range, line_total
from stockwright.functions.refusals import reject_when
from stockwright.functions.statuses import PENDING, STATUSES, status_in
from stockwright.functions.times import timestamp_literal, parse_timestamp
from stockwright.operators.constraints import with_key_taken
from stockwright.operators.history import creation_rows
from stockwright.operators.identity import get_max_ids, with_new_ids
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.order_intake import OrderTables
from stockwright.operators.ordered import with_window_columns, running_sum
from stockwright.sources.schemas import STOCK_KEY, get_column_names
from stockwright.sources.scratch import materialize

# Required columns (those without a default) per entity, and required fields per order line.
REQUIRED_COLUMNS = {
    "product": ("sku", "name", "category", "price"),
    "customer": ("email", "first_name", "last_name"),
    "stock": ("sku", "warehouse_code"),
    "order": ("email", "warehouse_code", "order_lines"),
}
REQUIRED_LINE_FIELDS = ("sku", "quantity")


def _select_staged_rows(
    import_rows: DataFrame, entity: str, *optional_columns: str
) -> DataFrame:
    staged = import_rows.where(F.col("entity") == entity)
    return staged.select("row_id", *REQUIRED_COLUMNS[entity], *optional_columns)


def _missing_value_error(entity: str) -> Column:
    return F.coalesce(
        *(
            reject_when(
                F.col(name).isNull(), errors.NOT_NULL_VIOLATION, f"{name} is missing"
            )
            for name in REQUIRED_COLUMNS[entity]
        )
    )


def _foreign_key_error(id_column: str, key: str) -> Column:
    return reject_when(
        F.col(id_column).isNull(),
        errors.FOREIGN_KEY_VIOLATION,
        f'unknown {key} "%s"',
        key,
    )


def _invalid_timestamp_error() -> Column:
    return reject_when(
        F.col("created_at").isNotNull() & parse_timestamp(F.col("created_at")).isNull(),
        errors.INVALID_TIME,
        'created_at "%s" is not a time',
        "created_at",
    )


def _created_at_or_default(default: datetime) -> Column:
    return F.coalesce(parse_timestamp(F.col("created_at")), timestamp_literal(default))


def _find(
    df: DataFrame,
    join_key: Column,
    lookup: DataFrame,
    lookup_key: Column,
    *extra_columns: str,
) -> DataFrame:
    """Add the id and any `extra_columns` of the matching `lookup` row with the lowest id."""
    id_column = lookup.columns[0]
    deduplicated = lookup.groupBy(lookup_key.alias("_key")).agg(
        F.min(id_column).alias(id_column),
        *(F.min_by(name, id_column).alias(name) for name in extra_columns),
    )
    return join_skewed_to_aggregate(
        df.withColumn("_key", join_key), deduplicated, "_key"
    ).drop("_key")


def _numbered(
    validated: DataFrame, target: DataFrame, import_rows: DataFrame
) -> DataFrame:
    (max_id,) = get_max_ids(target)
    is_accepted = F.col("refusal").isNull()
    return materialize(
        with_new_ids(
            validated, target.columns[0], max_id, ["row_id"], is_accepted, import_rows
        )
    )


def accepted(validated: DataFrame) -> DataFrame:
    return validated.where(F.col("refusal").isNull())


def quarantined(validated: DataFrame, import_rows: DataFrame) -> DataFrame:
    """Return the rejected rows exactly as staged, with `sqlstate` and `message` added."""
    rejections = validated.where(F.col("refusal").isNotNull()).select(
        "row_id", "refusal.*"
    )
    return import_rows.join(rejections, "row_id")


def _parse_products(
    import_rows: DataFrame, categories: DataFrame, as_of: datetime
) -> DataFrame:
    """Validate staged product values, round prices to the cent and look up category ids."""
    price = F.col("price").try_cast(MONEY)
    rejection = F.coalesce(
        _missing_value_error("product"),
        reject_when(
            ~text.matches("price", r"-?[0-9]+(\.[0-9]+)?"),
            errors.INVALID_NUMBER,
            'price "%s" is not a number',
            "price",
        ),
        reject_when(
            price.isNull(), errors.OUT_OF_RANGE, "price %s is too large", "price"
        ),
        reject_when(price < 0, errors.CHECK_VIOLATION, "price is negative"),
        reject_when(text.is_blank("name"), errors.CHECK_VIOLATION, "name is blank"),
        reject_when(
            ~text.matches("sku", text.SKU_FORMAT),
            errors.CHECK_VIOLATION,
            "sku is malformed",
        ),
    )
    parsed = _select_staged_rows(
        import_rows, "product", "description", "is_active"
    ).withColumns(
        {"refusal": rejection, "price": price, "created_at": timestamp_literal(as_of)}
    )
    return _find(parsed, F.col("category"), categories, F.col("name"))


def validate_products(
    import_rows: DataFrame, products: DataFrame, categories: DataFrame, as_of: datetime
) -> DataFrame:
    """Validate staged products as inserts, rejecting SKUs that are already in use."""
    parsed = _parse_products(import_rows, categories, as_of)
    is_valid = F.col("refusal").isNull() & F.col("category_id").isNotNull()
    rejection = F.coalesce(
        "refusal",
        reject_when(
            F.col("key_taken"), errors.UNIQUE_VIOLATION, 'sku "%s" is in use', "sku"
        ),
        _foreign_key_error("category_id", "category"),
    )
    validated = (
        with_key_taken(parsed, products, F.col("sku"), is_valid)
        .withColumn("refusal", rejection)
        .fillna({"is_active": True})
    )
    return _numbered(validated, products, import_rows)


def validate_product_updates(
    import_rows: DataFrame, categories: DataFrame, as_of: datetime
) -> DataFrame:
    """Validate staged products as upserts, allowing existing SKUs and a null `is_active`."""
    rejection = F.coalesce("refusal", _foreign_key_error("category_id", "category"))
    parsed = _parse_products(import_rows, categories, as_of)
    return materialize(parsed.withColumn("refusal", rejection))


def merge_products(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert accepted updates by SKU and return all products, each with its `action`.

    The latest update for a SKU is applied to every product with that SKU.
    """
    update_columns = ["category_id", "name", "price", "is_active"]
    staged_values = F.struct("row_id", *update_columns, "description", "created_at")
    latest = materialize(
        updates.groupBy("sku").agg(F.max_by(staged_values, "row_id").alias("staged"))
    )

    new_values = {name: F.coalesce(f"staged.{name}", name) for name in update_columns}
    has_changed = F.struct(*update_columns) != F.struct(
        *(new_values[name].alias(name) for name in update_columns)
    )
    existing = products.join(latest, "sku", "left").withColumns(
        new_values | {"action": F.when(has_changed, "updated").otherwise("unchanged")}
    )

    (max_id,) = get_max_ids(products)
    existing_skus = products.select("sku").distinct()
    unmatched = latest.join(existing_skus, "sku", "left_anti").select("sku", "staged.*")
    inserted = (
        with_new_ids(
            unmatched,
            "product_id",
            max_id,
            ["row_id"],
            F.lit(True),
            no_larger_than=latest,
        )
        .fillna({"is_active": True})
        .withColumn("action", F.lit("inserted"))
    )
    return union_by_name(
        df.select(*get_column_names("products"), "action")
        for df in (existing, inserted)
    )


def validate_customers(
    import_rows: DataFrame, customers: DataFrame, as_of: datetime
) -> DataFrame:
    """Validate staged customers. Emails keep their case, but uniqueness is case-insensitive."""
    rejection = F.coalesce(
        _invalid_timestamp_error(),
        _missing_value_error("customer"),
        reject_when(
            text.is_blank("first_name"), errors.CHECK_VIOLATION, "first_name is blank"
        ),
        reject_when(
            text.is_blank("last_name"), errors.CHECK_VIOLATION, "last_name is blank"
        ),
        reject_when(
            ~text.matches("email", text.EMAIL_FORMAT),
            errors.CHECK_VIOLATION,
            "email is malformed",
        ),
    )
    parsed = _select_staged_rows(import_rows, "customer", "created_at").withColumns(
        {"refusal": rejection, "created_at": _created_at_or_default(as_of)}
    )
    duplicate_error = reject_when(
        F.col("key_taken"), errors.UNIQUE_VIOLATION, 'email "%s" is in use', "email"
    )
    validated = with_key_taken(
        parsed, customers, F.lower("email"), F.col("refusal").isNull()
    )
    return _numbered(
        validated.withColumn("refusal", F.coalesce("refusal", duplicate_error)),
        customers,
        import_rows,
    )


def validate_stock_counts(
    import_rows: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    inventory: DataFrame,
) -> DataFrame:
    """Validate staged on-hand stock counts, rejecting any below the reserved quantity."""
    counts = _select_staged_rows(import_rows, "stock", "quantity").fillna(
        {"quantity": 0}
    )
    counts = _find(counts, F.col("sku"), products, F.col("sku"))
    counts = _find(counts, F.col("warehouse_code"), warehouses, F.col("code"))
    rejection = F.coalesce(
        _missing_value_error("stock"),
        _foreign_key_error("product_id", "sku"),
        _foreign_key_error("warehouse_id", "warehouse_code"),
        reject_when(
            F.col("quantity") < 0, errors.CHECK_VIOLATION, "quantity is negative"
        ),
        reject_when(
            F.col("quantity") < F.col("quantity_reserved"),
            errors.CHECK_VIOLATION,
            "quantity %s is below the %s reserved units",
            "quantity",
            "quantity_reserved",
        ),
    )
    joined = counts.join(inventory, STOCK_KEY, "left")
    return materialize(
        joined.select("row_id", *STOCK_KEY, "quantity", rejection.alias("refusal"))
    )


def merge_counts(inventory: DataFrame, counts: DataFrame) -> DataFrame:
    """Upsert the latest accepted count per stock key. Return all inventory rows with `action`."""
    latest = counts.groupBy(STOCK_KEY).agg(
        F.max_by("quantity", "row_id").alias("counted")
    )
    action = (
        F.when(F.col("quantity_on_hand").isNull(), "inserted")
        .when(F.col("counted") != F.col("quantity_on_hand"), "updated")
        .otherwise("unchanged")
    )
    return inventory.join(latest, STOCK_KEY, "full").select(
        *STOCK_KEY,
        F.coalesce("counted", "quantity_on_hand").alias("quantity_on_hand"),
        F.coalesce("quantity_reserved", F.lit(0)).alias("quantity_reserved"),
        action.alias("action"),
    )


def validate_orders(
    import_rows: DataFrame,
    customers: DataFrame,
    warehouses: DataFrame,
    products: DataFrame,
    order_tables: OrderTables,
    as_of: datetime,
) -> tuple[DataFrame, OrderTables]:
    """Validate staged orders and return the results along with the rows to insert.

    Each order is accepted or rejected as a whole. Ids are assigned in `created_at` order, lines
    use current prices, and stock availability is not checked.
    """
    staged = _select_staged_rows(import_rows, "order", "status", "created_at")
    lines = staged.select(
        "row_id", F.posexplode("order_lines").alias("line_index", "line")
    )
    lines = lines.select("row_id", "line_index", "line.sku", "line.quantity")
    lines = materialize(_find(lines, F.col("sku"), products, F.col("sku"), "price"))
    line_stats = lines.groupBy("row_id").agg(
        F.bool_or(F.col("sku").isNull() | F.col("quantity").isNull()).alias(
            "incomplete"
        ),
        F.bool_or(F.col("product_id").isNull()).alias("unknown_sku"),
        F.min("quantity").alias("least_quantity"),
        F.min("price").alias("least_price"),
        F.sum(line_total("price")).alias("total"),
        F.count("*").alias("line_count"),
    )

    headers = staged.withColumns(
        {
            "refusal": F.coalesce(
                _invalid_timestamp_error(), _missing_value_error("order")
            ),
            "sku_count": F.size(F.array_distinct("order_lines.sku")),
            "status": F.coalesce("status", F.lit(PENDING)),
            "created_at": _created_at_or_default(as_of),
        }
    ).join(line_stats, "row_id", "left")
    headers = _find(headers, F.lower("email"), customers, F.lower("email"))
    headers = _find(headers, F.col("warehouse_code"), warehouses, F.col("code"))
    rejection = F.coalesce(
        "refusal",
        reject_when(
            F.col("line_count").isNull(),
            errors.NOT_NULL_VIOLATION,
            "order_lines is empty",
        ),
        reject_when(
            F.col("incomplete"),
            errors.NOT_NULL_VIOLATION,
            "a line lacks its sku or quantity",
        ),
        _foreign_key_error("customer_id", "email"),
        _foreign_key_error("warehouse_id", "warehouse_code"),
        reject_when(
            F.col("unknown_sku"),
            errors.FOREIGN_KEY_VIOLATION,
            "a line has an unknown sku",
        ),
        reject_when(
            ~status_in("status", STATUSES),
            errors.CHECK_VIOLATION,
            'unknown status "%s"',
            "status",
        ),
        reject_when(
            F.col("least_quantity") < 1, errors.CHECK_VIOLATION, "a quantity is below 1"
        ),
        reject_when(
            F.col("least_price") < 0, errors.CHECK_VIOLATION, "a price is negative"
        ),
        reject_when(
            F.col("sku_count") < F.col("line_count"),
            errors.UNIQUE_VIOLATION,
            "a sku repeats",
        ),
        reject_when(
            ~is_in_money_range(F.col("total")),
            errors.OUT_OF_RANGE,
            "the total is too large",
        ),
    )
    value_columns = [
        "customer_id",
        "warehouse_id",
        "status",
        "created_at",
        "line_count",
    ]
    total_amount = F.col("total").try_cast(MONEY).alias("total_amount")
    headers = headers.select(
        "row_id", rejection.alias("refusal"), *value_columns, total_amount
    )

    max_order_id, max_item_id, max_history_id = get_max_ids(*order_tables)
    is_accepted = F.col("refusal").isNull()
    numbered = with_window_columns(
        headers,
        [],
        ["created_at", "row_id"],
        no_larger_than=import_rows,
        order_no=running_sum(is_accepted.cast("int")),
        lines_so_far=running_sum(F.when(is_accepted, F.col("line_count"))),
    )
    validated = materialize(
        numbered.withColumn("order_id", F.col("order_no") + max_order_id)
    )

    orders = accepted(validated)
    item_id = (
        F.col("lines_so_far")
        - F.col("line_count")
        + F.col("line_index")
        + max_item_id
        + 1
    )
    items = lines.join(orders, "row_id").withColumns(
        {"order_item_id": item_id, "unit_price": F.col("price")}
    )
    history = creation_rows(orders, F.col("order_no") + max_history_id)
    return validated, OrderTables(orders, items, history)
