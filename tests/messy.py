"""Generate a small dataset dominated by edge cases, with heavy contention for limited stock.

All names, emails and malformed strings are synthetic. The only guarantees are valid primary keys,
non-null required columns, and that duplicates of a request are identical.
"""

import json
import random
from datetime import UTC, datetime, timedelta

STATUSES = ["pending", "paid", "shipped", "delivered", "cancelled"]
INVALID_STATUSES = ["Paid", "", "refunded", 'say "when"\\']
INT_MAX = 2**31 - 1

PRODUCTS = 14
WAREHOUSES = 4
CUSTOMERS = 12
ORDERS = 260

# Timestamps that at least one job uses as a cutoff or range boundary.
BOUNDARY_TIMESTAMPS = [
    datetime(*day, tzinfo=UTC)
    for day in [
        (1970, 1, 1),
        (2024, 1, 1),
        (2026, 1, 1),
        (2026, 3, 1),
        (2026, 3, 28),
        (2026, 4, 1),
        (2026, 6, 1),
        (2026, 7, 1),
        (2026, 8, 27),
        (2026, 9, 10),
        (2026, 9, 24),
    ]
]

EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    " [ ] ",
    '"[]"',
    '{"product_id":1,"quantity":1}',
    "[{'product_id':1,'quantity':1}]",
    '[{"product_id":1,"quantity":1}',
    '[{"product_id":1,"quantity":1}] trailing',
    '[{"product_id":1,"quantity":1}],[2]',
    '[{"product_id":1,"quantity":1}]]',
    '[{"product_id":1,"quantity":1},]',
    '[{"product_id":01,"quantity":1}]',
    '[{"product_id":1,"quantity":NaN}]',
    '["{\\"product_id\\":1,\\"quantity\\":1}"]',
    '[{"product_id":1,"quantity":1},null]',
    '[{"product_id":1},3]',
    "[[1,2]]",
    "[{}]",
    '[{"product_id":1,"quantity":2.0}]',
    '[{"product_id":1e0,"quantity":1}]',
    '[{"product_id":1,"quantity":true}]',
    '[{"product_id":1,"quantity":" 1"}]',
    '[{"product_id":1,"quantity":"+1"}]',
    '[{"product_id":1,"quantity":"1\\n"}]',
    '[{"product_id":1,"quantity":[1]}]',
    '[{"product_id":1,"quantity":2147483648}]',
    '[{"product_id":9223372036854775808,"quantity":1}]',
    '[{"product_id":-9223372036854775808,"quantity":1}]',
    '[{"Product_Id":1,"quantity":1}]',
    '[{"product_id":2,"quantity":1},{"product_id":1,"quantity":0},{"quantity":1}]',
    '[{"product_id":null,"quantity":-1}]',
    '[{"product_id":1,"quantity":1,"quantity":null}]',
    '[{"product_id":1,"quantity":0,"quantity":1}]',
    '[{"product_id":"002","quantity":1},{"product_id":2,"quantity":1}]',
    '\n[ {"quantity":"1","product_id":"\\u0032","note":"]} \\"","gift":{"quantity":0}} ]\t',
]

EDGE_CASE_BODIES = [
    None,
    "",
    "[]",
    "null",
    "7",
    "{}",
    "{'productId':1,'warehouseId':1,'quantity':1}",
    '[{"productId":1,"warehouseId":1,"quantity":1}]',
    '{"productId":1,"warehouseId":1,"quantity":1} x',
    '{"productId":1,"warehouseId":1,"quantity":1,"rush":null}',
    '{"productId":1,"warehouseId":1,"quantity":1,"customerId":1}',
    '{"productId":1,"warehouseId":1,"quantity":0,"quantity":"01"}',
    '{"productId":1,"warehouseId":1,"quantity":1.0}',
    '{"productId":1,"warehouseId":1,"quantity":2147483648}',
    '{"productId":9007199254740991,"warehouseId":1,"quantity":1}',
    '{"productId":9007199254740992,"warehouseId":1,"quantity":1}',
    '{"customerId":1,"warehouseId":1,"items":[]}',
    '{"customerId":1,"warehouseId":1,"items":[null]}',
    '{"customerId":1,"warehouseId":1,"items":{"productId":1,"quantity":1}}',
    '{"customerId":1,"warehouseId":1,"items":"[{\\"productId\\":1,\\"quantity\\":1}]"}',
    '{"customerId":1,"warehouseId":1,"items":[{"productId":1,"quantity":1},4]}',
    '{"customerId":1,"warehouseId":1,"items":[{"productId":1,"quantity":1,"note":""}]}',
    '{"items":5,"customerId":1,"warehouseId":1,"items":[{"productId":2,"quantity":1}]}',
    '{"items":[[5]],"customerId":1,"warehouseId":1,"items":[{"productId":2,"quantity":1}]}',
    '{"customerId":1,"warehouseId":1,"items":[{"productId":2,"quantity":1}],"items":5}',
    *(
        json.dumps(
            {
                "customerId": 1,
                "warehouseId": 1,
                "items": [{"productId": n + 1, "quantity": 1} for n in range(count)],
            }
        )
        for count in (100, 101)
    ),
]

EDGE_CASE_GET_REQUESTS = [
    ("/", None),
    ("/API/health", None),
    ("/api/health", "verbose=1"),
    ("/api/health\n", None),
    ("/api/orders", None),
    ("/api/customers//orders", None),
    ("/api/customers/1/2/orders", None),
    ("/api/customers/0/orders", None),
    ("/api/customers/001/orders", "page=2"),
    ("/api/customers/١/orders", None),
    ("/api/products/+1/availability", "warehouseId=1"),
    ("/api/products/1/availability", None),
    ("/api/products/1/availability", "warehouseId=1&"),
    ("/api/products/1/availability", "warehouseId=1&warehouseId=1"),
    ("/api/products/1/availability", "xwarehouseId=1"),
    ("/api/products/1/availability", "warehouseId=%31"),
    ("/api/reports/best-selling", None),
    ("/api/reports/best-selling", "start=2026-02-30&end=2026-03-01"),
    ("/api/reports/best-selling", "start=2026-1-1&end=2026-03-01"),
    ("/api/reports/best-selling", "start=0000-01-01&end=2026-03-01"),
    ("/api/reports/best-selling", "start=0001-01-01&end=9999-12-31&limit=100"),
    ("/api/reports/best-selling", "start=2026-01-01&end=2026-09-01&limit=0"),
    ("/api/reports/best-selling", "start=2026-01-01&end=2026-09-01&limit=101"),
    ("/api/reports/best-selling", "start=2026-01-01&end=2026-09-01&limit="),
    ("/api/reports/best-selling", "start=2026-01-01&end=2026-09-01&limit"),
    ("/api/reports/best-selling", "start=2026-01-01&end=2026-09-01&limit=2&limit=2"),
    ("/api/reports/best-selling", "limit=002&end=2026-09-01&start=2026-01-01"),
]

EDGE_CASE_PRICES = [
    None,
    "",
    "1,50",
    "1.",
    ".5",
    "1e2",
    " 1",
    "-1",
    "-0.004",
    "0.005",
    "9999999999.995",
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "n/a",
    "2026-02-30 10:00:00+02",
    "2026-03-08 24:00:00+00",
    "2026-03-08 02:30:60+00",
    "2026-03-08 02:30:00+16",
    "2026-03-08 02:30:00-15",
    "2026-03-08T02:30:00+00",
    "2026-03-08 02:30:00+00\n",
]
EDGE_CASE_EMAILS = [
    "a@b",
    "a@@b.c",
    "a b@c.d",
    "a@b.c\n",
    "a\x0b@b.c",
    "ÄNNE@example.com",
    "",
]
EDGE_CASE_SKUS = ["sku-1", "-A", "A-", "A--B", "A B", "A\n", ""]


class _RandomDataGenerator(random.Random):
    def mostly(self, default, edge_cases, edge_case_rate=0.15):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def product(self):
        """Return a product ID skewed towards hot key 1. The highest ID has no matching product."""
        return self.mostly(
            self.randint(2, 9), [1] * 16 + list(range(10, PRODUCTS + 2)), 0.45
        )

    def warehouse(self):
        return self.mostly(self.choice([1, 1, 2]), range(3, WAREHOUSES + 2), 0.1)

    def customer(self):
        return self.mostly(
            self.randint(2, CUSTOMERS - 1), [1] * 9 + [CUSTOMERS + 1], 0.4
        )

    def quantity(self):
        return self.mostly(self.randint(1, 4), [0, -2, 9, 17, INT_MAX], 0.08)

    def status(self):
        return self.mostly(self.choice(STATUSES), INVALID_STATUSES, 0.05)

    def moment(self):
        boundary_ts = self.choice(BOUNDARY_TIMESTAMPS) - timedelta(
            microseconds=self.randint(0, 1)
        )
        return self.mostly(
            BOUNDARY_TIMESTAMPS[-1] - timedelta(hours=self.randint(0, 7000)),
            [boundary_ts],
            0.3,
        )

    def sku(self):
        return self.mostly(
            f"SKU-{self.randint(1, PRODUCTS + 6)}", [None, *EDGE_CASE_SKUS], 0.06
        )

    def email(self):
        email = f"üser{self.randint(1, CUSTOMERS + 6)}@example.com"
        return self.mostly(
            self.choice([email, email.upper()]), [None, *EDGE_CASE_EMAILS], 0.1
        )

    def name(self):
        return self.mostly("Name", [None, "", "  ", "\t"], 0.1)

    def time_text(self):
        day = self.randint(1, 4)
        offset = self.choice(["+03", "-05"])
        return self.mostly(f"2026-08-0{day} 09:30:00{offset}", EDGE_CASE_TIMESTAMPS)

    def lines(self, product_key):
        products = list({self.product() for _ in range(self.randint(1, 3))})
        self.shuffle(products)
        products += self.mostly([], [products], 0.04)
        return [
            {product_key: product, "quantity": self.quantity()} for product in products
        ]

    def feed(self, rows):
        """Build a shuffled request feed with duplicates. IDs are sparse and may overlap across feeds."""
        request_ids = self.sample(range(1, 4000), len(rows))
        requests = [
            row | {"request_id": request_id, "requested_at": self.moment()}
            for request_id, row in zip(request_ids, rows)
        ]
        requests += self.sample(requests, len(requests) // 10)
        self.shuffle(requests)
        return requests


def generate_messy_tables(seed):
    rng = _RandomDataGenerator(seed)
    orders = [
        {
            "order_id": 10 * n,
            "customer_id": rng.customer(),
            "warehouse_id": rng.warehouse(),
            "status": rng.status(),
            "total_amount": rng.choice(
                ["0.00", "-0.50", "2.50", "5.00", "9999999999.99"]
            ),
            "created_at": rng.moment(),
        }
        for n in range(1, ORDERS + 1)
    ]
    items = [
        {
            "order_id": 10 * rng.randint(1, ORDERS + 3),
            "product_id": rng.product(),
            "quantity": rng.quantity(),
            "unit_price": rng.mostly(
                "2.50", ["0.00", "-1.25", "3.10", "9999999999.99"]
            ),
        }
        for _ in range(3 * ORDERS)
    ]
    return _generate_master_data(rng) | {
        "shop_orders": orders,
        "order_items": items,
        "order_status_history": _generate_status_history(rng, orders),
        "stock_requests": rng.feed(_generate_stock_requests(rng)),
        "status_requests": rng.feed(_generate_status_requests(rng, orders)),
        "api_requests": rng.feed(_generate_api_requests(rng)),
        "import_rows": [_generate_import_row(rng) for _ in range(500)],
    }


def _generate_master_data(rng):
    products = [
        {"category_id": 1 + n % 5, "sku": f"SKU-{n}", "price": f"{n}.25"}
        for n in range(1, PRODUCTS + 1)
    ]
    products[9] |= {"is_active": False, "name": " "}
    products[10] |= {"price": "-3.00"}
    products[11] |= {"price": "9999999999.99"}
    products[12] |= {"sku": "SKU-2", "price": "0.00"}
    products[13] |= {"sku": "SKU-14\n", "description": ""}
    customers = [{"email": f"üser{n}@example.com"} for n in range(1, CUSTOMERS + 1)]
    customers[4] |= {"email": "ÜSER2@example.com", "first_name": ""}
    customers[5] |= {"email": "a@b.c\n", "last_name": "\t"}
    inventory = []
    for product in range(1, PRODUCTS + 2):
        for warehouse in range(1, WAREHOUSES + 2):
            reserved = rng.mostly(rng.randint(5, 40), [0, -3], 0.08) * (
                4 if product == 1 else 1
            )
            available = rng.mostly(rng.randint(0, 40), [-1, -4]) * (
                4 if product == 1 else 1
            )
            if rng.random() < 0.93:
                inventory.append(
                    {
                        "product_id": product,
                        "warehouse_id": warehouse,
                        "quantity_on_hand": reserved + available,
                        "quantity_reserved": reserved,
                    }
                )
    return {
        "categories": [{"name": name} for name in ("Tools", "tools", "Tools", " ")],
        "warehouses": [
            {"code": "WH1"},
            {"code": "WH2", "country_code": "NL\n"},
            {"code": "WH2", "is_active": False},
            {"code": "w", "name": ""},
        ],
        "products": products,
        "customers": customers,
        "inventory": inventory,
    }


def _generate_status_history(rng, orders):
    rows = []
    for order in [*orders, orders[0] | {"order_id": 5}]:
        status, changed_at = None, order["created_at"]
        for _ in range(150 if order is orders[1] else rng.randint(0, 4)):
            new_status = (
                rng.status() if status else rng.mostly("pending", STATUSES, 0.3)
            )
            rows.append(
                {
                    "order_id": order["order_id"],
                    "old_status": rng.mostly(status, [None, *STATUSES]),
                    "new_status": new_status,
                    "changed_at": changed_at,
                }
            )
            status = new_status
            changed_at += timedelta(
                hours=rng.choice([-30, 0, 1.00001, 24, 24, 25, 900])
            )
    rng.shuffle(rows)
    return rows


def _generate_stock_requests(rng):
    def generate_inventory_key():
        return {
            "product_id": rng.mostly(rng.product(), [None], 0.03),
            "warehouse_id": rng.mostly(rng.warehouse(), [None], 0.03),
        }

    def generate_order(items_json):
        return {
            "kind": "order",
            "customer_id": rng.mostly(rng.customer(), [None], 0.02),
            "warehouse_id": rng.mostly(rng.warehouse(), [None], 0.02),
            "items_json": items_json,
        }

    quantities = (rng.mostly(rng.quantity(), [None], 0.03) for _ in range(250))
    return [
        *(generate_inventory_key() | {"kind": "check"} for _ in range(80)),
        *(
            generate_inventory_key() | {"kind": "reserve", "quantity": quantity}
            for quantity in quantities
        ),
        *(generate_order(json.dumps(rng.lines("product_id"))) for _ in range(250)),
        *(
            generate_order(payload) | {"customer_id": 1, "warehouse_id": 1}
            for payload in EDGE_CASE_PAYLOADS
        ),
        generate_inventory_key() | {"kind": "Reserve", "quantity": 1},
    ]


def _generate_status_requests(rng, orders):
    hot_order_id = next(
        order["order_id"] for order in orders if order["status"] == "pending"
    )
    return [
        {
            "order_id": rng.mostly(
                rng.choice(orders)["order_id"], [hot_order_id] * 12 + [None, 5], 0.2
            ),
            "new_status": rng.mostly(rng.status(), [None], 0.02),
        }
        for _ in range(1200)
    ]


def _generate_api_requests(rng):
    def get(path, query=None):
        return {"http_method": "GET", "url_path": path, "url_query": query}

    def post(path, body):
        return {"http_method": "POST", "url_path": path, "body": body}

    def generate_reservation():
        return {"productId": rng.product(), "quantity": rng.quantity()}

    def generate_order():
        return {"customerId": rng.customer(), "items": rng.lines("productId")}

    def generate_date_range():
        return f"start={rng.moment().date()}&end={rng.moment().date()}"

    body_factories = {
        "/api/inventory/reserve": generate_reservation,
        "/api/orders": generate_order,
    }
    return [
        *(
            get(f"/api/customers/{rng.randint(1, CUSTOMERS + 1)}/orders")
            for _ in range(40)
        ),
        *(
            get(
                f"/api/products/{rng.product()}/availability",
                f"warehouseId={rng.warehouse()}",
            )
            for _ in range(60)
        ),
        *(
            get("/api/reports/best-selling", generate_date_range() + suffix)
            for suffix in ["", "&limit=3"] * 20
        ),
        *(get(path, query) for path, query in EDGE_CASE_GET_REQUESTS),
        *(
            post(path, json.dumps(generate_body() | {"warehouseId": rng.warehouse()}))
            for path, generate_body in [*body_factories.items()] * 110
        ),
        *(post(path, body) for path in body_factories for body in EDGE_CASE_BODIES),
        post("/api/health", "{"),
        get("/api/health") | {"body": "{"},
    ]


def _generate_import_row(rng):
    def generate_line():
        quantity = rng.mostly(rng.quantity(), [None], 0.03)
        return rng.mostly({"sku": rng.sku(), "quantity": quantity}, [None], 0.02)

    return {
        "entity": rng.choice(
            ["product", "customer", "stock", "order", "order", "Order"]
        ),
        "sku": rng.sku(),
        "name": rng.name(),
        "category": rng.mostly("Tools", [None, "tools", "TOOLS"], 0.3),
        "price": rng.mostly(f"{rng.randint(1, 20)}.25", EDGE_CASE_PRICES, 0.3),
        "is_active": rng.choice([None, True, False]),
        "email": rng.email(),
        "first_name": rng.name(),
        "last_name": rng.name(),
        "warehouse_code": rng.mostly(
            rng.choice(["WH1", "WH2"]), [None, "wh1", "w"], 0.08
        ),
        "quantity": rng.mostly(rng.randint(0, 60), [None, -1]),
        "status": rng.mostly(rng.status(), [None]),
        "created_at": rng.time_text(),
        "order_lines": rng.mostly(
            [generate_line() for _ in range(rng.randint(1, 3))], [None, []], 0.05
        ),
    }
