"""Reference implementation that processes requests one at a time, used to verify the batch jobs."""

import json
import re
from collections import Counter, defaultdict

from stockwright.errors import RequestRejectedError
from tests.tables import assert_same_rows, read_tables

STATUSES = ("pending", "paid", "shipped", "delivered", "cancelled")
STEPS = "pending>paid pending>cancelled paid>shipped paid>cancelled shipped>delivered".split()


def require(condition, sqlstate, message=None):
    if not condition:
        raise RequestRejectedError(sqlstate, message)


def try_call(func, *args):
    """Call func and return (result, sqlstate, message), catching RequestRejectedError."""
    try:
        return func(*args), None, None
    except RequestRejectedError as error:
        return None, error.sqlstate, error.message


def parse_strict_json(text):
    def reject_constant(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=reject_constant)


def parse_bounded_int(value, min_value, max_value):
    is_integer = type(value) in (int, str) and re.fullmatch("-?[0-9]+", str(value))
    return int(value) if is_integer and min_value <= int(value) <= max_value else None


def parse_order_payload(request):
    """Parse an order request into (error, line_no, product_id, quantities by product)."""
    if None in (request["customer_id"], request["warehouse_id"], request["items_json"]):
        return "null_argument", None, None, None
    try:
        elements = parse_strict_json(request["items_json"])
    except ValueError:
        elements = None
    if not elements or not isinstance(elements, list):
        return "not_array", None, None, None
    lines = []
    for element in elements:
        if not isinstance(element, dict):
            return "bad_element", None, None, None
        raw_line = element.get("product_id"), element.get("quantity")
        line = [
            parse_bounded_int(value, -(2**bits), 2**bits - 1)
            for value, bits in zip(raw_line, (63, 31))
        ]
        if line.count(None) > raw_line.count(None):
            return "bad_element", None, None, None
        lines.append(line)
    for line_no, line in enumerate(lines, 1):
        if None in line or line[1] < 1:
            return (
                "missing_field" if None in line else "bad_quantity",
                line_no,
                None,
                None,
            )
    duplicates = [
        product for product, n in Counter(line[0] for line in lines).items() if n > 1
    ]
    if duplicates:
        return "duplicate_product", None, min(duplicates), None
    return None, None, None, dict(lines)


class SequentialShop:
    def __init__(self, data_dir):
        self.tables = tables = read_tables(data_dir)
        self.products = {row["product_id"]: row for row in tables["products"]}
        self.warehouses = {row["warehouse_id"]: row for row in tables["warehouses"]}
        self.customers = {row["customer_id"] for row in tables["customers"]}
        self.orders = {row["order_id"]: row for row in tables["shop_orders"]}
        self.stock = {
            (row["product_id"], row["warehouse_id"]): row for row in tables["inventory"]
        }
        self.units = defaultdict(Counter)
        for line in tables["order_items"]:
            self.units[line["order_id"]][line["product_id"]] += line["quantity"]
        self.orders_of = defaultdict(list)
        for order in tables["shop_orders"]:
            self.orders_of[order["customer_id"]].append(order)
        self._last_ids = {}

    def feed(self, table, *kinds):
        requests_by_id = {row["request_id"]: row for row in self.tables[table]}
        return [
            row
            for _, row in sorted(requests_by_id.items())
            if not kinds or row["kind"] in kinds
        ]

    def assert_published(self, store):
        """Assert that the store's inventory and order tables match the sequential results."""
        for table in (
            "inventory",
            "shop_orders",
            "order_items",
            "order_status_history",
        ):
            assert_same_rows(store.read(table), self.tables[table])

    def insert(self, table, id_column, **values):
        if table not in self._last_ids:
            self._last_ids[table] = max(
                (row[id_column] for row in self.tables[table]), default=0
            )
        self._last_ids[table] += 1
        self.tables[table].append({id_column: self._last_ids[table]} | values)
        return self.tables[table][-1]

    def look_up(self, product, warehouse):
        require(product in self.products, "P0002", f"product {product} does not exist")
        require(
            warehouse in self.warehouses,
            "P0002",
            f"warehouse {warehouse} does not exist",
        )
        row = self.stock.get((product, warehouse), Counter())
        on_hand = row["quantity_on_hand"]
        reserved = row["quantity_reserved"]
        return on_hand, reserved, on_hand - reserved

    def check_line(self, product, warehouse, quantity):
        *_, available = self.look_up(product, warehouse)
        for entity, key, row in [
            ("product", product, self.products[product]),
            ("warehouse", warehouse, self.warehouses[warehouse]),
        ]:
            require(row["is_active"], "JD002", f"{entity} {key} is not active")
        require(
            quantity <= available,
            "JD001",
            f"insufficient stock for product {product} in warehouse {warehouse}: "
            f"requested {quantity}, available {available}",
        )
        return available - quantity

    def reserve(self, product, warehouse, quantity):
        has_required_args = None not in (product, warehouse, quantity)
        require(
            has_required_args,
            "22023",
            "product id, warehouse id and quantity must not be NULL",
        )
        require(quantity > 0, "22023", f"quantity must be positive, got {quantity}")
        remaining = self.check_line(product, warehouse, quantity)
        self.stock[product, warehouse]["quantity_reserved"] += quantity
        return remaining

    def place_order(self, customer, warehouse, quantities, created_at):
        require(
            customer in self.customers, "P0002", f"customer {customer} does not exist"
        )
        lines = sorted(quantities.items())
        for product, quantity in lines:
            self.check_line(product, warehouse, quantity)
        prices = {product: self.products[product]["price"] for product in quantities}
        total = sum(quantity * prices[product] for product, quantity in lines)
        require(total < 10**10, "22003", "numeric field overflow")
        require(min(prices.values()) >= 0, "23514")

        order = self.insert(
            "shop_orders",
            "order_id",
            customer_id=customer,
            warehouse_id=warehouse,
            status=None,
            total_amount=total,
            created_at=created_at,
        )
        self.orders[order["order_id"]], self.units[order["order_id"]] = order, Counter(
            quantities
        )
        self.orders_of[customer].append(order)
        self.record_status(order, "pending", created_at)
        for product, quantity in lines:
            self.insert(
                "order_items",
                "order_item_id",
                order_id=order["order_id"],
                product_id=product,
                quantity=quantity,
                unit_price=prices[product],
                available_after=self.reserve(product, warehouse, quantity),
            )
        return order

    def record_status(self, order, status, changed_at):
        change = {
            "old_status": order["status"],
            "new_status": status,
            "changed_at": changed_at,
        }
        self.insert(
            "order_status_history", "history_id", order_id=order["order_id"], **change
        )
        order["status"] = status

    def change_status(self, order_id, status, changed_at, update_inventory=True):
        require(order_id is not None and status in STATUSES, "22023")
        require(order_id in self.orders, "P0002")
        order = self.orders[order_id]
        previous_status = order["status"]
        if previous_status == status:
            return previous_status
        require(f"{previous_status}>{status}" in STEPS, "JD003")
        if update_inventory and status in ("shipped", "cancelled"):
            warehouse = order["warehouse_id"]
            stock_updates = {}
            require(
                all(
                    (product, warehouse) in self.stock
                    for product in self.units[order_id]
                ),
                "22000",
            )
            for product, units in self.units[order_id].items():
                row = self.stock[product, warehouse]
                reserved = row["quantity_reserved"] - units
                on_hand = row["quantity_on_hand"] - units * (status == "shipped")
                require(0 <= reserved <= on_hand, "23514")
                stock_updates[product] = {
                    "quantity_on_hand": on_hand,
                    "quantity_reserved": reserved,
                }
            for product, quantities in stock_updates.items():
                self.stock[product, warehouse].update(quantities)
        self.record_status(order, status, changed_at)
        return previous_status

    def serve_reservation(self, request):
        args = request["product_id"], request["warehouse_id"], request["quantity"]
        remaining, sqlstate, message = try_call(self.reserve, *args)
        outcome = {"sqlstate": sqlstate, "message": message, "remaining": remaining}
        return request | outcome | {"ok": sqlstate is None}

    def serve_order(self, request):
        payload_error, _, _, quantities = parse_order_payload(request)
        args = request["customer_id"], request["warehouse_id"], quantities
        order, sqlstate = None, "22023"
        if not payload_error:
            order, sqlstate, _ = try_call(
                self.place_order, *args, request["requested_at"]
            )
        order_fields = order or {"order_id": None, "total_amount": None}
        return request | order_fields | {"sqlstate": sqlstate, "ok": sqlstate is None}

    def serve_status(self, request, update_inventory=True):
        args = request["order_id"], request["new_status"], request["requested_at"]
        previous_status, sqlstate, _ = try_call(
            self.change_status, *args, update_inventory
        )
        outcome = "unchanged" if previous_status == request["new_status"] else "changed"
        return request | {
            "kind": "status",
            "ok": sqlstate is None,
            "outcome": "refused" if sqlstate else outcome,
            "sqlstate": sqlstate,
            "previous_status": previous_status,
        }

    def serve_reservations(self):
        return [
            self.serve_reservation(row)
            for row in self.feed("stock_requests", "reserve")
        ]

    def serve_orders(self):
        return [self.serve_order(row) for row in self.feed("stock_requests", "order")]

    def serve_statuses(self, update_inventory=True):
        return [
            self.serve_status(row, update_inventory)
            for row in self.feed("status_requests")
        ]
