"""Test individual Shop calls: return values, exact errors and no side effects on rejection."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import product

import pytest

from stockwright.errors import RequestRejectedError
from stockwright.plans.serving.orders import classify_order_errors, create_orders
from stockwright.plans.serving.reservations import reserve_stock
from stockwright.plans.serving.statuses import (
    classify_status_errors,
    update_order_statuses,
)
from stockwright.shop import Shop
from stockwright.sources.store import Store
from tests.sequential import STATUSES, STEPS
from tests.tables import tuples

TABLES = {
    "categories": [{}],
    "warehouses": [{}, {"code": "WH2"}, {"code": "WH3", "is_active": False}],
    "customers": [{}, {"email": "other@example.com"}],
    "products": [
        {"price": "10.00"},
        {"sku": "SKU-2", "price": "24.50"},
        {"sku": "SKU-3", "price": "99.90"},
        {"sku": "SKU-4", "is_active": False},
    ],
    "inventory": [{"quantity_on_hand": 10}] * 3,
}


@pytest.fixture
def shop(spark, make_store, output_dir):
    return Shop(spark, make_store(**TABLES), output_dir)


def lines(*pairs):
    return [
        {"product_id": product_id, "quantity": quantity}
        for product_id, quantity in pairs
    ]


def refusal(func, *args):
    with pytest.raises(RequestRejectedError) as exc_info:
        func(*args)
    return str(exc_info.value)


def test_order_lifecycle_from_creation_to_shipment(shop):
    order_id = shop.create_order(1, 1, lines((3, 1), (1, 3), (2, 2)))
    orders = tuples(
        shop.customer_orders(1), "order_id", "status", "total_amount", "item_count"
    )
    assert orders == [(order_id, "pending", Decimal("178.90"), 6)]
    assert shop.reserve_stock(1, 1, 2) == 5

    assert shop.update_order_status(order_id, "paid") == "pending"
    assert shop.update_order_status(order_id, "paid") == "paid"
    assert shop.update_order_status(order_id, "shipped") == "paid"
    cancel_error = refusal(shop.update_order_status, order_id, "cancelled")
    assert (
        cancel_error
        == f"JD003: order {order_id} cannot change from shipped to cancelled"
    )
    assert tuple(shop.product_availability(1, 1)) == (7, 2, 5)
    history = [
        (row.old_status, row.new_status)
        for row in shop.order_history(order_id).collect()
    ]
    assert history == [(None, "pending"), ("pending", "paid"), ("paid", "shipped")]

    summary_query = (
        "SELECT quantity_available FROM product_inventory_summary WHERE sku = :sku"
    )
    assert tuples(shop.sql(summary_query, sku="SKU-2")) == [(8,)]
    assert tuples(shop.sql("SELECT sum(line_total) FROM order_items")) == [
        (Decimal("178.90"),)
    ]


def test_rejected_writes_leave_store_unchanged(shop):
    expected = "JD001: insufficient stock for product 3 in warehouse 1: requested 11, available 10"
    assert refusal(shop.create_order, 1, 1, lines((1, 2), (3, 11))) == expected
    assert refusal(shop.reserve_stock, 3, 1, 11) == expected
    assert refusal(shop.reserve_stock, 4, 9, 1) == "P0002: warehouse 9 does not exist"
    assert shop.store.location == shop.store.data_dir


def test_reads_distinguish_unknown_ids_from_empty_results(shop):
    assert tuple(shop.product_availability(4, 3)) == (0, 0, 0)
    assert refusal(shop.product_availability, 9, 9) == "P0002: product 9 does not exist"
    assert refusal(shop.product_availability, 1, None).startswith("22023")
    assert shop.customer_orders(2).isEmpty()
    assert refusal(shop.customer_orders, 9) == "P0002: customer 9 does not exist"
    assert refusal(shop.customer_orders, None) == "22023: customer id must not be NULL"


def test_best_sellers_reject_invalid_arguments(shop):
    march, april = date(2026, 3, 1), date(2026, 4, 1)
    invalid_args = [(None, april, 1), (april, march, 1), (march, april, 0)]
    assert [refusal(shop.best_selling_products, *args) for args in invalid_args] == [
        "22023: start date, end date and limit must not be NULL",
        "22023: start date 2026-04-01 is after end date 2026-03-01",
        "22023: limit must be at least 1, got 0",
    ]


def test_best_sellers_count_sold_orders_in_inclusive_utc_date_range(spark, make_store):
    """Each order's quantity is a distinct power of ten, so the sum shows which were counted."""
    march, april = (datetime(2026, month, 1, tzinfo=UTC) for month in (3, 4))
    microsecond = timedelta(microseconds=1)
    boundaries = [march - microsecond, march, april - microsecond, april]
    orders = [{"status": "paid", "created_at": ts} for ts in boundaries]
    orders += [{"status": status} for status in STATUSES]
    items = [
        {"order_id": n + 1, "product_id": 1, "quantity": 10**n}
        for n in range(len(orders))
    ]
    shop = Shop(spark, make_store(shop_orders=orders, order_items=items))
    start_date = date(2026, 3, 1)
    end_date = date(2026, 3, 31)
    assert (
        shop.best_selling_products(start_date, end_date).first().units_sold == 11100110
    )
    assert shop.best_selling_products(end_date, end_date).first().units_sold == 100


def test_competing_requests_never_oversell(spark, make_store, output_dir):
    items_json = '[{"product_id":2,"quantity":1},{"product_id":1,"quantity":1}]'
    reservation = {"kind": "reserve", "product_id": 1, "warehouse_id": 1, "quantity": 1}
    order = {
        "kind": "order",
        "customer_id": 1,
        "warehouse_id": 1,
        "items_json": items_json,
    }
    low_stock = {"inventory": [{"quantity_on_hand": 5}, {"quantity_on_hand": 3}]}
    store_dir = make_store(
        **TABLES | low_stock, stock_requests=[reservation] * 12 + [order] * 8
    )

    remaining = dict(tuples(reserve_stock(spark, store_dir), "request_id", "remaining"))
    assert list(remaining.values()) == [4, 3, 2, 1, 0] + [None] * 7
    order_ids = dict(
        tuples(create_orders(spark, store_dir, output_dir), "request_id", "order_id")
    )
    assert list(order_ids.values()) == [1, 2, 3] + [None] * 5
    assert tuples(Store(spark, output_dir).read("inventory"), "quantity_reserved") == [
        (3,),
        (3,),
    ]


def test_rejected_order_error_messages(spark, make_store):
    line = '{"product_id":%s,"quantity":%s}'
    cases = [
        (None, 1, "[]", "customer id, warehouse id and items must not be NULL"),
        (9, 1, line % (1, 1), "items must be a non-empty JSON array"),
        (
            9,
            1,
            f"[{{}},{line % (1, 2.5)}]",
            'items must be objects with integer "product_id" and "quantity"',
        ),
        (
            9,
            1,
            f"[{line % (1, 1)},{{}}]",
            'item 2 must have "product_id" and "quantity"',
        ),
        (9, 1, f"[{line % (1, -1)},{{}}]", "item 1: quantity must be positive, got -1"),
        (
            9,
            1,
            f"[{line % (2, 1)},{line % (2, 3)}]",
            "product 2 appears more than once in items",
        ),
        (9, 9, f"[{line % (8, 1)}]", "customer 9 does not exist"),
        (1, 9, f"[{line % (8, 1)}]", "product 8 does not exist"),
        (1, 3, f"[{line % (4, 1)}]", "product 4 is not active"),
        (1, 3, f"[{line % (4, 1)},{line % (1, 1)}]", "warehouse 3 is not active"),
        (
            1,
            2,
            f"[{line % (8, 1)},{line % (1, 1)}]",
            "insufficient stock for product 1 in warehouse 2: requested 1, available 0",
        ),
    ]
    requests = [
        {
            "kind": "order",
            "customer_id": customer,
            "warehouse_id": warehouse,
            "items_json": items,
        }
        for customer, warehouse, items, _ in cases
    ]
    rejected_df = classify_order_errors(
        spark, make_store(**TABLES, stock_requests=requests)
    )
    assert [row[-1] for row in tuples(rejected_df)] == [case[-1] for case in cases]


def test_all_status_transitions(spark, make_store):
    pairs = list(product(STATUSES, repeat=2))
    requests = [
        {"order_id": n, "new_status": new} for n, (_, new) in enumerate(pairs, 1)
    ]
    store_dir = make_store(
        shop_orders=[{"status": old} for old, _ in pairs], status_requests=requests
    )
    outcomes = dict(
        tuples(update_order_statuses(spark, store_dir), "order_id", "outcome")
    ).values()
    assert list(outcomes) == [
        (
            "unchanged"
            if old == new
            else "changed" if f"{old}>{new}" in STEPS else "refused"
        )
        for old, new in pairs
    ]


def test_rejected_status_request_error_messages(spark, make_store):
    updates = [
        (None, "paid"),
        (9, "lost"),
        (9, "paid"),
        (1, "shipped"),
        (1, "cancelled"),
    ]
    store_dir = make_store(
        **TABLES,
        shop_orders=[{}],
        order_items=[
            {"order_id": 1, "product_id": product_id} for product_id in (1, 4)
        ],
        status_requests=[
            {"order_id": order_id, "new_status": status} for order_id, status in updates
        ],
    )
    assert [row[1:] for row in tuples(classify_status_errors(spark, store_dir))] == [
        ("22023", 400, "INVALID_ARGUMENT", "order id and status must not be NULL"),
        ("22023", 400, "INVALID_ARGUMENT", 'unknown order status "lost"'),
        ("P0002", 404, "NOT_FOUND", "order 9 does not exist"),
        (
            "JD003",
            409,
            "INVALID_TRANSITION",
            "order 1 cannot change from pending to shipped",
        ),
        (
            "22000",
            500,
            "INTERNAL_ERROR",
            "order 1: 1 of 2 lines have no inventory row in warehouse 1",
        ),
    ]


def make_values_df(spark, columns, *values):
    values_sql = ", ".join(f"({row_id}, {row})" for row_id, row in enumerate(values))
    return spark.sql(f"VALUES {values_sql} AS new_rows (row_id, {columns})")


def test_inserts_populate_ids_defaults_and_history_and_deletes_cascade(spark, shop):
    orders = shop.insert(
        "shop_orders",
        make_values_df(spark, "customer_id, warehouse_id", "2, 1", "1, 1"),
    )
    assert tuples(orders, "order_id", "customer_id", "status", "total_amount") == [
        (1, 2, "pending", 0),
        (2, 1, "pending", 0),
    ]
    columns = "order_id, product_id, quantity, unit_price"
    shop.insert(
        "order_items", make_values_df(spark, columns, "1, 4, 1, 2.5", "2, 1, 1, 2.5")
    )
    foreign_key_error = refusal(shop.delete, "products", "product_id = 4")
    assert foreign_key_error == "23001: order_items_product_id_fkey"
    assert refusal(shop.delete, "customers", "true") == "23001: orders_customer_id_fkey"

    shop.delete("shop_orders", "order_id = 1")
    shop.delete("products", "product_id = 4")
    for table in ("shop_orders", "order_items", "order_status_history"):
        assert tuples(shop.store.read(table), "order_id") == [(2,)]
    assert shop.store.read("products").count() == 3


@pytest.mark.parametrize(
    ("table", "columns", "values", "expected"),
    [
        ("categories", "name", ["'Toys'", "'TOOLS'"], "23505: categories_name_key"),
        ("categories", "name", ["'Toys'", "'toys'"], "23505: categories_name_key"),
        ("categories", "name", ["'  '"], "23514: categories_name_not_blank"),
        ("categories", "description", ["'x'"], "23502: categories_name_not_null"),
        (
            "categories",
            "category_id, name",
            ["7, 'Toys'"],
            "428C9: column category_id cannot be written",
        ),
        ("inventory", "product_id, warehouse_id", ["1, 1"], "23505: inventory_pkey"),
        (
            "inventory",
            "product_id, warehouse_id",
            ["1, 9"],
            "23503: inventory_warehouse_id_fkey",
        ),
        (
            "inventory",
            "product_id, warehouse_id, quantity_reserved",
            ["1, 2, 1"],
            "23514: inventory_reserved_within_on_hand",
        ),
        ("order_items", "quantity, unit_price", ["2000000000, 5"], "22003: line_total"),
    ],
)
def test_constraint_violation_rejects_entire_insert(
    spark, shop, table, columns, values, expected
):
    assert (
        refusal(shop.insert, table, make_values_df(spark, columns, *values)) == expected
    )
    assert shop.store.location == shop.store.data_dir
