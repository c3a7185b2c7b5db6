"""Reference implementation of the HTTP API, built on SequentialShop."""

import json
import re
from collections import Counter
from datetime import date
from functools import cache

from tests.sequential import (
    SequentialShop,
    try_call,
    parse_bounded_int,
    require,
    parse_strict_json,
)

MAX_ID = 2**53 - 1
ROUTES = {
    "GET /api/health": "health",
    "GET /api/customers/([^/]*)/orders": "customer_orders",
    "GET /api/products/([^/]*)/availability": "availability",
    "GET /api/reports/best-selling": "best_selling",
    "POST /api/inventory/reserve": "reserve",
    "POST /api/orders": "create_order",
}
ERRORS = {
    "no route": (404, "ROUTE_NOT_FOUND"),
    "no json": (400, "BAD_REQUEST"),
    "shape": (400, "VALIDATION_ERROR"),
    "22023": (400, "INVALID_ARGUMENT"),
    "22003": (400, "INVALID_ARGUMENT"),
    "P0002": (404, "NOT_FOUND"),
    "JD001": (409, "INSUFFICIENT_STOCK"),
    "JD002": (409, "NOT_ACTIVE"),
    "23514": (500, "INTERNAL_ERROR"),
}
REQUEST_ERROR_CODES = {"ROUTE_NOT_FOUND", "BAD_REQUEST", "VALIDATION_ERROR"}


def number(value, max_value=MAX_ID):
    require(parse_bounded_int(value, 1, max_value), "shape")
    return int(value)


def day(text):
    require(re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text), "shape")
    try:
        return date.fromisoformat(text)
    except ValueError:
        return require(False, "shape")


def require_exact_fields(value, *field_names):
    require(isinstance(value, dict) and set(value) == set(field_names), "shape")
    return [value[name] for name in field_names]


def parse_query(request):
    pairs = [pair.partition("=") for pair in (request["url_query"] or "").split("&")]
    query = {name: value for name, _, value in pairs}
    require(len(query) == len(pairs), "shape")
    return query


def parse_body(request):
    require(request["body"] is not None, "shape")
    try:
        return parse_strict_json(request["body"])
    except ValueError:
        return require(False, "no json")


def match_route(request):
    for pattern, route in ROUTES.items():
        if match := re.fullmatch(
            pattern, f"{request['http_method']} {request['url_path']}"
        ):
            return route, match.groups()
    return None, ()


class SequentialWeb(SequentialShop):
    def serve(self, *routes):
        requests = self.feed("api_requests")
        return [
            self.respond(row)
            for row in requests
            if not routes or match_route(row)[0] in routes
        ]

    def respond(self, request):
        route, path_ids = match_route(request)
        body, error, message = try_call(
            getattr(self, f"on_{route or 'nothing'}"), request, *path_ids
        )
        status, error_code = ERRORS.get(
            error, (201 if route == "create_order" else 200, None)
        )
        return {
            "request_id": request["request_id"],
            "route": route,
            "http_status": status,
            "error_code": error_code,
            "sqlstate": error,
            "message": message,
            "body": body or {},
            "response": body
            and json.dumps(body, separators=(",", ":"), ensure_ascii=False),
        }

    def on_nothing(self, request):
        require(False, "no route")

    def on_health(self, request):
        return {"status": "ok", "database": "ok"}

    def on_customer_orders(self, request, path_id):
        customer = number(path_id)
        require(
            customer in self.customers, "P0002", f"customer {customer} does not exist"
        )
        customer_orders = self.orders_of[customer]
        customer_orders.sort(
            key=lambda order: (order["created_at"], order["order_id"]), reverse=True
        )
        order_summaries = [
            {
                "orderId": order["order_id"],
                "status": order["status"],
                "totalAmount": f"{order['total_amount']:.2f}",
                "itemCount": sum(self.units[order["order_id"]].values()),
                "createdAt": order["created_at"].isoformat(timespec="milliseconds")[:23]
                + "Z",
            }
            for order in customer_orders
        ]
        return {"customerId": customer, "orders": order_summaries}

    def on_availability(self, request, path_id):
        inventory_key = number(path_id), number(
            *require_exact_fields(parse_query(request), "warehouseId")
        )
        keys = "productId warehouseId quantityOnHand quantityReserved quantityAvailable".split()
        return dict(zip(keys, inventory_key + self.look_up(*inventory_key)))

    def on_best_selling(self, request):
        start, end, limit = require_exact_fields(
            {"limit": "10"} | parse_query(request), "start", "end", "limit"
        )
        start_date = day(start)
        end_date = day(end)
        limit = number(limit, 100)
        require(
            start_date <= end_date,
            "22023",
            f"start date {start} is after end date {end}",
        )
        products = _rank_best_sellers(self, start_date, end_date)[:limit]
        return {"start": start, "end": end, "limit": limit, "products": products}

    def on_reserve(self, request):
        product, warehouse, quantity = require_exact_fields(
            parse_body(request), "productId", "warehouseId", "quantity"
        )
        line = number(product), number(warehouse), number(quantity, 2**31 - 1)
        keys = ["productId", "warehouseId", "reservedQuantity", "quantityAvailable"]
        return dict(zip(keys, (*line, self.reserve(*line))))

    def on_create_order(self, request):
        customer, warehouse, items = require_exact_fields(
            parse_body(request), "customerId", "warehouseId", "items"
        )
        ids = number(customer), number(warehouse)
        require(isinstance(items, list) and 1 <= len(items) <= 100, "shape")
        raw_lines = [
            require_exact_fields(item, "productId", "quantity") for item in items
        ]
        lines = sorted(
            (number(product), number(quantity, 2**31 - 1))
            for product, quantity in raw_lines
        )
        for (product, _), (next_product, _) in zip(lines, lines[1:]):
            message = f"product {product} appears more than once in items"
            require(product != next_product, "22023", message)
        return {
            "orderId": self.place_order(*ids, dict(lines), request["requested_at"])[
                "order_id"
            ]
        }


@cache
def _rank_best_sellers(shop, first, last):
    sold_order_ids = {
        order_id
        for order_id, order in shop.orders.items()
        if order["status"] in ("paid", "shipped", "delivered")
        and first <= order["created_at"].date() <= last
    }
    units, revenue = Counter(), Counter()
    for line in shop.tables["order_items"]:
        if line["order_id"] in sold_order_ids:
            units[line["product_id"]] += line["quantity"]
            revenue[line["product_id"]] += line["quantity"] * line["unit_price"]
    return [
        {
            "productId": product,
            "sku": shop.products.get(product, {}).get("sku"),
            "name": shop.products.get(product, {}).get("name"),
            "unitsSold": units[product],
            "revenue": f"{revenue[product]:.2f}",
        }
        for product in sorted(units, key=lambda key: (-units[key], -revenue[key], key))
    ]
