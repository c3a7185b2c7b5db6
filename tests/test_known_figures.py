"""Tests against a sample shop with fixed prices, stock and orders, and known expected results."""

import json

import pytest
from pyspark.errors import PySparkException

from stockwright.plans.loading.datasets import generate_large_dataset, reload_dataset
from stockwright.plans.web.api import replay_api_traffic
from stockwright.shop import Shop
from tests.tables import tuples, write_tables

# List prices by SKU. A product's ID is its 1-based position in this mapping.
PRICES = {
    "ELEC-1001": "199.00",
    "ELEC-1002": "89.90",
    "ELEC-1003": "39.90",
    "HOME-2003": "79.00",
    "OUTD-3001": "229.00",
    "OUTD-3002": "69.90",
    "OUTD-3003": "29.90",
    "BOOK-4001": "54.00",
    "BOOK-4002": "32.00",
    "OFFC-5003": "14.90",
    "SPRT-6001": "139.90",
    "SPRT-6002": "34.90",
}
# On-hand stock: (SKU, warehouse code, quantity).
STOCK = [
    ("ELEC-1001", "HEL1", 40),
    ("ELEC-1002", "HEL1", 120),
    ("HOME-2003", "HEL1", 30),
    ("OUTD-3001", "HEL1", 15),
    ("BOOK-4001", "HEL1", 30),
    ("OFFC-5003", "HEL1", 300),
    ("OUTD-3001", "TRE1", 10),
    ("OUTD-3001", "OUL1", 8),
]
# Orders sorted by date: (customer ID, warehouse code, status, local time, quantities by SKU).
ORDERS = [
    (
        1,
        "HEL1",
        "delivered",
        "2026-01-08 10:15:00+02",
        {"ELEC-1001": 1, "ELEC-1003": 2},
    ),
    (
        2,
        "TRE1",
        "delivered",
        "2026-02-03 09:30:00+02",
        {"OUTD-3001": 1, "OUTD-3003": 2},
    ),
    (
        2,
        "HEL1",
        "delivered",
        "2026-02-27 12:48:00+02",
        {"BOOK-4001": 1, "OFFC-5003": 3},
    ),
    (
        1,
        "TRE1",
        "delivered",
        "2026-03-11 08:20:00+02",
        {"SPRT-6001": 1, "SPRT-6002": 1},
    ),
    (
        2,
        "OUL1",
        "delivered",
        "2026-03-30 15:10:00+03",
        {"OUTD-3002": 1, "OUTD-3003": 1},
    ),
    (2, "TRE1", "delivered", "2026-05-22 13:03:00+03", {"BOOK-4002": 2}),
    (1, "HEL1", "cancelled", "2026-08-02 22:17:00+03", {"HOME-2003": 1}),
    (2, "HEL1", "paid", "2026-09-10 07:55:00+03", {"ELEC-1001": 1, "ELEC-1002": 1}),
    (2, "HEL1", "pending", "2026-09-22 12:14:00+03", {"OFFC-5003": 5, "BOOK-4001": 1}),
]


def generate_staging_rows():
    for sku, price in PRICES.items():
        yield {
            "entity": "product",
            "sku": sku,
            "name": sku,
            "category": "Tools",
            "price": price,
        }
    for customer_id in (1, 2, 3):
        names = {"first_name": "Test", "last_name": "Buyer"}
        yield {"entity": "customer", "email": f"buyer{customer_id}@example.com"} | names
    for sku, code, quantity in STOCK:
        yield {
            "entity": "stock",
            "sku": sku,
            "warehouse_code": code,
            "quantity": quantity,
        }
    for customer_id, code, status, created_at, quantities in ORDERS:
        yield {
            "entity": "order",
            "email": f"Buyer{customer_id}@example.com",
            "warehouse_code": code,
            "status": status,
            "created_at": created_at,
            "order_lines": [
                {"sku": sku, "quantity": count} for sku, count in quantities.items()
            ],
        }


def generate_api_requests():
    reservation = {"productId": 1, "warehouseId": 1}
    items = [{"productId": 4, "quantity": 1}, {"productId": 1, "quantity": 2}]
    calls = {
        "best sellers": "/api/reports/best-selling?start=2026-01-01&end=2026-06-30&limit=3",
        "orders": "/api/customers/1/orders",
        "no orders": "/api/customers/3/orders",
        "no customer": "/api/customers/999/orders",
        "stocked": "/api/products/1/availability?warehouseId=1",
        "not stocked": "/api/products/1/availability?warehouseId=3",
        "too many": ("/api/inventory/reserve", reservation | {"quantity": 40}),
        "reserved": ("/api/inventory/reserve", reservation | {"quantity": 2}),
        "ordered": ("/api/orders", {"customerId": 3, "warehouseId": 1, "items": items}),
        "first order": "/api/customers/3/orders",
        "no route": "/api/nothing?here=1",
    }
    for name, call in calls.items():
        if isinstance(call, str):
            path, _, query = call.partition("?")
            yield name, {
                "http_method": "GET",
                "url_path": path,
                "url_query": query or None,
            }
        else:
            yield name, {
                "http_method": "POST",
                "url_path": call[0],
                "body": json.dumps(call[1]),
            }


@pytest.fixture(scope="module")
def loaded_dir(spark, tmp_path_factory):
    staging_dir = write_tables(
        tmp_path_factory.mktemp("staging"),
        categories=[{}],
        warehouses=[{"code": code} for code in ("HEL1", "TRE1", "OUL1")],
        import_rows=list(generate_staging_rows()),
        api_requests=[request for _, request in generate_api_requests()],
    )
    store_dir = str(tmp_path_factory.mktemp("loaded"))
    reload_dataset(spark, staging_dir, store_dir)
    return store_dir


def test_api_responses(spark, loaded_dir):
    responses = tuples(replay_api_traffic(spark, loaded_dir), "request_id", "response")
    body = {
        name: json.loads(text)
        for (name, _), (_, text) in zip(generate_api_requests(), responses)
    }

    ranking = body["best sellers"]["products"]
    assert [
        (product["sku"], product["unitsSold"], product["revenue"])
        for product in ranking
    ] == [
        ("OUTD-3003", 3, "89.70"),
        ("OFFC-5003", 3, "44.70"),
        ("ELEC-1003", 2, "79.80"),
    ]
    assert [tuple(order.values()) for order in body["orders"]["orders"]] == [
        (7, "cancelled", "79.00", 1, "2026-08-02T19:17:00.000Z"),
        (4, "delivered", "174.80", 2, "2026-03-11T06:20:00.000Z"),
        (1, "delivered", "278.80", 3, "2026-01-08T08:15:00.000Z"),
    ]
    assert body["no orders"] == {"customerId": 3, "orders": []}
    assert body["no customer"]["error"] == {
        "code": "NOT_FOUND",
        "message": "customer 999 does not exist",
        "sqlstate": "P0002",
    }
    assert list(body["stocked"].values()) == [1, 1, 40, 1, 39]
    assert list(body["not stocked"].values()) == [1, 3, 0, 0, 0]
    assert body["too many"]["error"]["message"].endswith("requested 40, available 39")
    assert body["reserved"]["quantityAvailable"] == 37
    assert body["ordered"] == {"orderId": 10}
    (order,) = body["first order"]["orders"]
    assert (order["status"], order["totalAmount"], order["itemCount"]) == (
        "pending",
        "477.00",
        3,
    )
    assert (
        body["no route"]["error"]["message"]
        == "Route GET /api/nothing?here=1 not found"
    )


def test_table_functions(spark, loaded_dir):
    def query(function_call):
        return Shop(spark, loaded_dir).sql(f"SELECT * FROM {function_call}").collect()

    orders = query("get_customer_orders(1)")
    assert [(row.order_id, row.item_count) for row in orders] == [
        (7, 1),
        (4, 2),
        (1, 3),
    ]
    assert query("get_product_availability(1, 1)") == [(40, 1, 39)]
    assert query("get_product_availability(1, 3)") == [(0, 0, 0)]
    ranking = sorted(query("get_best_selling_products('2026-01-01', '2026-06-30', 3)"))
    assert [row.sku for row in ranking] == ["OUTD-3003", "OFFC-5003", "ELEC-1003"]


@pytest.mark.parametrize(
    ("call", "message"),
    [
        ("get_customer_orders(NULL)", "22023: customer id must not be NULL"),
        ("get_customer_orders(999)", "P0002: customer 999 does not exist"),
        (
            "get_product_availability(1, NULL)",
            "22023: product id and warehouse id must not",
        ),
        ("get_product_availability(99, 9)", "P0002: product 99 does not exist"),
        ("get_product_availability(1, 9)", "P0002: warehouse 9 does not exist"),
        (
            "get_best_selling_products(NULL, '2026-01-01', 3)",
            "22023: start date, end date and",
        ),
        (
            "get_best_selling_products('2026-01-02', '2026-01-01', 3)",
            "22023: .* is after end date",
        ),
        (
            "get_best_selling_products('2026-01-01', '2026-06-30', 0)",
            "22023: limit .* got 0",
        ),
    ],
)
def test_table_functions_reject_invalid_arguments(spark, loaded_dir, call, message):
    with pytest.raises(PySparkException, match=rf"USER_RAISED_EXCEPTION\] {message}"):
        Shop(spark, loaded_dir).sql(f"SELECT * FROM {call}").collect()


def test_inventory_summary_reflects_cancellations_and_shipments(spark, loaded_dir):
    shop = Shop(spark, loaded_dir)

    def get_stock(sku):
        summary_df = shop.sql(
            "SELECT * FROM product_inventory_summary WHERE sku = :sku", sku=sku
        )
        return summary_df.first()[-4:]

    assert [get_stock("ELEC-1001"), get_stock("OUTD-3001")] == [
        (1, 40, 1, 39),
        (3, 33, 0, 33),
    ]
    assert shop.update_order_status(9, "cancelled") == "pending"
    assert shop.update_order_status(8, "shipped") == "paid"
    assert [get_stock("ELEC-1001"), get_stock("OFFC-5003")] == [
        (1, 39, 0, 39),
        (1, 300, 0, 300),
    ]


def test_create_initializes_new_store_and_rejects_existing(spark, output_dir):
    shop = Shop.create(spark, output_dir)
    shop.insert(
        "categories", spark.createDataFrame([(1, "Garden")], ["row_id", "name"])
    )
    columns = ["row_id", "code", "name", "city", "country_code"]
    shop.insert(
        "warehouses",
        spark.createDataFrame([(1, "AMS1", "Main", "Zaandam", "NL")], columns),
    )
    generate_large_dataset(spark, output_dir, output_dir, size=20)
    assert tuples(Shop(spark, output_dir).sql("SELECT count(*) FROM shop_orders")) == [
        (200,)
    ]
    with pytest.raises(FileExistsError):
        Shop.create(spark, output_dir)
