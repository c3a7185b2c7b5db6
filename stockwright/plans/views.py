"""Spark SQL views and table functions over the store."""

from pyspark.sql import DataFrame

from stockwright.functions.money import MONEY, line_total
from stockwright.functions.statuses import is_sold
from stockwright.functions.times import MICROS_PER_DAY, utc_month
from stockwright.operators import sales, stock
from stockwright.operators.layout import MONTH
from stockwright.plans.report_store import read_order_tables_by
from stockwright.sources.schemas import STORE_SCHEMAS
from stockwright.sources.store import Store

SUMMARY_VIEW = "product_inventory_summary"

# SQL table functions over the views, keyed by signature. Each has a validation branch that adds
# no rows, so invalid arguments raise an error even when the result would be empty.
_TABLE_FUNCTIONS = {
    "get_customer_orders(buyer BIGINT)": """
        SELECT order_id, status, total_amount, item_count, created_at
        FROM orders_with_item_count WHERE customer_id = buyer
        UNION ALL
        SELECT NULL, NULL, NULL, NULL, NULL
        FROM (SELECT count(*) AS found FROM customers WHERE customer_id = buyer)
        WHERE CASE
            WHEN buyer IS NULL THEN raise_error('22023: customer id must not be NULL')
            WHEN found = 0 THEN raise_error(printf('P0002: customer %s does not exist', buyer))
            ELSE false END
        ORDER BY created_at DESC, order_id DESC
    """,
    "get_product_availability(item BIGINT, site BIGINT)": """
        FROM (
            SELECT 1 AS product, 0 AS warehouse, 0 AS on_hand, 0 AS reserved
            FROM products WHERE product_id = item
            UNION ALL SELECT 0, 1, 0, 0 FROM warehouses WHERE warehouse_id = site
            UNION ALL SELECT 0, 0, quantity_on_hand, quantity_reserved
            FROM inventory WHERE product_id = item AND warehouse_id = site
        )
        |> AGGREGATE count_if(product = 1) AS products, count_if(warehouse = 1) AS warehouses,
                     sum(on_hand) AS quantity_on_hand, sum(reserved) AS quantity_reserved
        |> WHERE CASE
            WHEN item IS NULL OR site IS NULL
                THEN raise_error('22023: product id and warehouse id must not be NULL')
            WHEN products = 0 THEN raise_error(printf('P0002: product %s does not exist', item))
            WHEN warehouses = 0 THEN raise_error(printf('P0002: warehouse %s does not exist', site))
            ELSE true END
        |> SELECT quantity_on_hand, quantity_reserved,
                  quantity_on_hand - quantity_reserved AS quantity_available
    """,
    "get_best_selling_products(first_day DATE, last_day DATE, places INT)": f"""
        FROM sold_lines
        |> WHERE {MONTH} >= trunc(first_day, 'month') AND {MONTH} <= last_day
             AND created_at >= timestamp_micros(unix_date(first_day) * {MICROS_PER_DAY})
             AND created_at < timestamp_micros((unix_date(last_day) + 1) * {MICROS_PER_DAY})
        |> AGGREGATE sum(quantity) AS units_sold, sum(quantity * unit_price) AS revenue
           GROUP BY product_id
        |> EXTEND row_number() OVER (ORDER BY units_sold DESC, revenue DESC, product_id) sales_rank
        |> WHERE sales_rank <= places
        |> LEFT JOIN products USING (product_id)
        |> SELECT sales_rank, product_id, sku, name, units_sold, revenue
        |> UNION ALL (
            SELECT NULL, NULL, NULL, NULL, NULL, NULL FROM range(1) WHERE CASE
                WHEN first_day IS NULL OR last_day IS NULL OR places IS NULL
                    THEN raise_error('22023: start date, end date and limit must not be NULL')
                WHEN first_day > last_day THEN raise_error(
                    printf('22023: start date %s is after end date %s',
                           string(first_day), string(last_day)))
                WHEN places < 1
                    THEN raise_error(printf('22023: limit must be at least 1, got %s', places))
                ELSE false END
        )
    """,
}


def register_views(store: Store) -> None:
    """Register the store's current version as temporary views.

    The eight tables are registered under their own names, with two derived columns:
    `inventory.quantity_available` and `order_items.line_total` (null on overflow).
    Also registers the views `product_inventory_summary`, `orders_with_item_count`, `sold_lines` and
    `sales_per_day`, and the table functions `get_customer_orders`, `get_product_availability` and
    `get_best_selling_products`. Invalid calls raise an error whose message includes the SQLSTATE.
    """
    views = {table: store.read(table) for table in STORE_SCHEMAS}
    orders = views["shop_orders"]
    items = views["order_items"]
    inventory = views["inventory"]
    catalogue = stock.catalogue(views["products"], views["categories"])
    views |= {
        "inventory": inventory.select("*", stock.available_quantity()),
        "order_items": items.withColumn("line_total", line_total().try_cast(MONEY)),
        SUMMARY_VIEW: stock.with_total_stock(catalogue, inventory),
        "orders_with_item_count": sales.with_item_count(
            *read_order_tables_by(store, "customer_id")
        ),
        "sold_lines": _sold_lines_with_order_time(
            *read_order_tables_by(store, "created_at")
        ),
        "sales_per_day": sales.sales_per_day(orders, items),
    }
    for name, view in views.items():
        view.createOrReplaceTempView(name)
    for signature, query in _TABLE_FUNCTIONS.items():
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS TABLE RETURN {query}"
        )


def _sold_lines_with_order_time(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return sold order lines with the order's timestamp and month.

    These columns are also used as join keys when present in `items`.
    """
    if MONTH not in orders.columns:
        orders = orders.withColumn(MONTH, utc_month("created_at"))
    sold_orders = orders.where(is_sold()).select("order_id", "created_at", MONTH)
    return items.join(
        sold_orders, [name for name in sold_orders.columns if name in items.columns]
    )
