"""Explicit schemas for all job inputs. Schemas are never inferred from files."""

STORE_SCHEMAS = {
    "categories": "category_id bigint, name string, description string, created_at timestamp",
    "warehouses": (
        "warehouse_id bigint, code string, name string, city string, country_code string, "
        "is_active boolean, created_at timestamp"
    ),
    "products": (
        "product_id bigint, category_id bigint, sku string, name string, description string, "
        "price decimal(12,2), is_active boolean, created_at timestamp"
    ),
    "customers": (
        "customer_id bigint, email string, first_name string, last_name string, "
        "created_at timestamp"
    ),
    # Files may store 32-bit quantities. They are widened to bigint on read to prevent overflow.
    "inventory": (
        "product_id bigint, warehouse_id bigint, quantity_on_hand bigint, quantity_reserved bigint"
    ),
    "shop_orders": (
        "order_id bigint, customer_id bigint, warehouse_id bigint, status string, "
        "total_amount decimal(12,2), created_at timestamp"
    ),
    "order_items": (
        "order_item_id bigint, order_id bigint, product_id bigint, quantity int, "
        "unit_price decimal(12,2)"
    ),
    "order_status_history": (
        "history_id bigint, order_id bigint, old_status string, new_status string, "
        "changed_at timestamp"
    ),
}

# Input feeds to be applied to the store. Delivery is at-least-once, so rows may be duplicated.
FEED_SCHEMAS = {
    "stock_requests": (
        "request_id bigint, requested_at timestamp, kind string, customer_id bigint, "
        "warehouse_id bigint, product_id bigint, quantity int, items_json string"
    ),
    "status_requests": (
        "request_id bigint, requested_at timestamp, order_id bigint, new_status string"
    ),
    "api_requests": (
        "request_id bigint, requested_at timestamp, http_method string, url_path string, "
        "url_query string, body string"
    ),
    "import_rows": (
        "row_id bigint, entity string, sku string, name string, category string, "
        "description string, price string, is_active boolean, email string, first_name string, "
        "last_name string, warehouse_code string, quantity int, status string, created_at string, "
        "order_lines array<struct<sku:string,quantity:int>>"
    ),
}

SCHEMAS = STORE_SCHEMAS | FEED_SCHEMAS

STOCK_KEY = ["product_id", "warehouse_id"]


def get_column_names(table: str) -> list[str]:
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]


def id_column(table: str) -> str:
    return get_column_names(table)[0]


def primary_key(table: str) -> list[str]:
    return STOCK_KEY if table == "inventory" else [id_column(table)]
