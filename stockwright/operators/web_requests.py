"""Route and validate raw web requests before they access the store."""

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.json import is_json, starts_with_bracket, parse_json
from stockwright.functions.refusals import web_error
from stockwright.functions.text import matches, parse_positive
from stockwright.functions.times import parse_date

# The HTTP method and path of each route. ID matches any single path segment.
ROUTES = {
    "health": ("GET", "/api/health"),
    "customer_orders": ("GET", "/api/customers/ID/orders"),
    "availability": ("GET", "/api/products/ID/availability"),
    "best_selling": ("GET", "/api/reports/best-selling"),
    "reserve": ("POST", "/api/inventory/reserve"),
    "create_order": ("POST", "/api/orders"),
}
WRITE_ROUTES = ("reserve", "create_order")

# Ids must be JavaScript safe integers, and quantities must fit a signed 32-bit integer.
MAX_ID = 2**53 - 1
MAX_QUANTITY = 2**31 - 1
MAX_ITEMS = 100
MAX_LIMIT = 100
DEFAULT_LIMIT = 10

_BODY_SCHEMA = "customerId string, warehouseId string, productId string, quantity string, items string"
_ITEM_VALUES_SCHEMA = "array<struct<productId:string,quantity:string>>"
_ITEM_MAP_SCHEMA = "array<map<string,string>>"

_INVALID_ID_MESSAGE = f"must be an integer from 1 to {MAX_ID}"
_INVALID_DATE_MESSAGE = "must be given once, as a date written YYYY-MM-DD"
_EXTRA_PROPERTIES_MESSAGE = "must not have additional properties"


class _RouteSpec(NamedTuple):
    """A route's arguments (null if missing or invalid) and its (error condition, message) pairs."""

    arguments: dict[str, Column]
    faults: list[tuple[Column, str]]


def on_route(*names: str) -> Column:
    return F.col("route").isin(*names)


def parse_web_requests(requests: DataFrame, *routes: str) -> DataFrame:
    """Deduplicate requests and add the `route` and either an `error` or the typed arguments.

    If `routes` is given, only requests for those routes are kept. Depending on the routes, the
    arguments are `customer_id`, `product_id`, `warehouse_id`, `start`, `end`, `limit` and, for both
    write routes, `items` sorted by product. Matching is case-sensitive, and nothing is URL-decoded.
    """
    routed = requests.withColumn("route", _resolve_route(routes or tuple(ROUTES)))
    routed = (routed.where(on_route(*routes)) if routes else routed).distinct()

    arguments = defaultdict(list)
    validation_errors = [F.lit(None)]
    for route in routes or ROUTES:
        spec = _ROUTE_SPECS[route]()
        for name, value in spec.arguments.items():
            arguments[name].append(F.when(on_route(route), value))
        validation_errors += [
            F.when(on_route(route) & condition, message)
            for condition, message in spec.faults
        ]

    body = F.when(on_route(*WRITE_ROUTES), F.col("body"))
    url = F.concat_ws("?", "url_path", "url_query")
    not_found_message = F.format_string("Route %s %s not found", "http_method", url)
    invalid_json_message = F.lit("Body is not valid JSON")
    error = (
        F.when(
            F.col("route").isNull(),
            web_error(404, "ROUTE_NOT_FOUND", not_found_message),
        )
        .when(
            body.isNotNull() & ~is_json(body),
            web_error(400, "BAD_REQUEST", invalid_json_message),
        )
        .when(
            F.col("fault").isNotNull(),
            web_error(400, "VALIDATION_ERROR", F.col("fault")),
        )
    )
    # Mask escaped quotes so a string cannot be parsed as an items array. No valid value has them.
    fields = parse_json(F.regexp_replace(body, r'\\(["\\]|u0022)', "?"), _BODY_SCHEMA)
    return (
        routed.withColumn("fields", fields)
        .withColumns({name: F.coalesce(*values) for name, values in arguments.items()})
        .withColumn("fault", F.coalesce(*validation_errors))
        .select(*requests.columns, "route", error.alias("error"), *arguments)
    )


def _resolve_route(names: tuple[str, ...]) -> Column:
    def matches_endpoint(method: str, path: str) -> Column:
        return (F.col("http_method") == method) & matches(
            "url_path", path.replace("ID", "[^/]*")
        )

    return F.coalesce(
        *(F.when(matches_endpoint(*ROUTES[name]), name) for name in names)
    )


def _path_id() -> Column:
    return parse_positive(F.split_part("url_path", F.lit("/"), F.lit(4)), MAX_ID)


def _query_value(name: str) -> Column:
    """Return the value of a query parameter if it appears exactly once, otherwise null."""
    values = F.regexp_extract_all("url_query", F.lit(rf"(?:\A|&){name}=([^&]*)"), 1)
    return F.when(F.size(values) == 1, F.get(values, 0))


def _query_param_count() -> Column:
    return F.regexp_count("url_query", F.lit("&")) + 1


def _customer_orders_spec() -> _RouteSpec:
    return _RouteSpec(
        {"customer_id": _path_id()},
        [(F.isnull("customer_id"), f"params/id {_INVALID_ID_MESSAGE}")],
    )


def _availability_spec() -> _RouteSpec:
    warehouse_id = parse_positive(_query_value("warehouseId"), MAX_ID)
    error_rules = [
        (F.isnull("product_id"), f"params/id {_INVALID_ID_MESSAGE}"),
        (
            F.isnull("warehouse_id"),
            f"querystring/warehouseId {_INVALID_ID_MESSAGE}, given once",
        ),
        (_query_param_count() > 1, f"querystring {_EXTRA_PROPERTIES_MESSAGE}"),
    ]
    return _RouteSpec(
        {"product_id": _path_id(), "warehouse_id": warehouse_id}, error_rules
    )


def _best_selling_spec() -> _RouteSpec:
    raw_limit = _query_value("limit")
    limit = parse_positive(F.coalesce(raw_limit, F.lit(str(DEFAULT_LIMIT))), MAX_LIMIT)
    dates = {name: parse_date(_query_value(name)) for name in ("start", "end")}
    error_rules = [
        (F.isnull("start"), f"querystring/start {_INVALID_DATE_MESSAGE}"),
        (F.isnull("end"), f"querystring/end {_INVALID_DATE_MESSAGE}"),
        (
            F.isnull("limit"),
            f"querystring/limit must be an integer from 1 to {MAX_LIMIT}",
        ),
        (
            _query_param_count() > F.nvl2(raw_limit, F.lit(3), F.lit(2)),
            f"querystring {_EXTRA_PROPERTIES_MESSAGE}",
        ),
    ]
    return _RouteSpec(dates | {"limit": limit.cast("int")}, error_rules)


def _parse_line(written: Column) -> Column:
    return F.struct(
        parse_positive(written["productId"], MAX_ID).alias("product_id"),
        parse_positive(written["quantity"], MAX_QUANTITY).cast("int").alias("quantity"),
    )


def _has_extra_properties(keys: Column, *allowed_keys: str) -> Column:
    return F.exists(keys, lambda key: ~key.isin(*allowed_keys))


def _write(items: Column, *allowed_keys: str) -> _RouteSpec:
    """Build the spec shared by write routes: a JSON object with a warehouse id and valid lines."""
    body = F.col("body")
    error_rules = [
        (body.isNull() | ~starts_with_bracket(body, "{"), "body must be an object"),
        (F.isnull("warehouse_id"), f"body/warehouseId {_INVALID_ID_MESSAGE}"),
        (
            _has_extra_properties(F.json_object_keys(body), *allowed_keys),
            f"body {_EXTRA_PROPERTIES_MESSAGE}",
        ),
        (F.exists("items.product_id", F.isnull), f"productId {_INVALID_ID_MESSAGE}"),
        (
            F.exists("items.quantity", F.isnull),
            f"quantity must be from 1 to {MAX_QUANTITY}",
        ),
    ]
    warehouse_id = parse_positive(F.col("fields.warehouseId"), MAX_ID)
    return _RouteSpec({"warehouse_id": warehouse_id, "items": items}, error_rules)


def _reserve_spec() -> _RouteSpec:
    return _write(
        F.array(_parse_line(F.col("fields"))), "productId", "warehouseId", "quantity"
    )


def _create_order_spec() -> _RouteSpec:
    items_json = F.when(
        starts_with_bracket(F.col("fields.items"), "["), F.col("fields.items")
    )
    items = F.sort_array(
        F.transform(parse_json(items_json, _ITEM_VALUES_SCHEMA), _parse_line)
    )
    item_keys = F.flatten(
        F.transform(parse_json(items_json, _ITEM_MAP_SCHEMA), F.map_keys)
    )
    has_valid_size = F.coalesce(F.size("items").between(1, MAX_ITEMS), F.lit(False))
    error_rules = [
        (F.isnull("customer_id"), f"body/customerId {_INVALID_ID_MESSAGE}"),
        (~has_valid_size, f"body/items must be an array of 1 to {MAX_ITEMS} objects"),
        (
            _has_extra_properties(item_keys, "productId", "quantity"),
            f"body/items {_EXTRA_PROPERTIES_MESSAGE}",
        ),
    ]
    customer_id = parse_positive(F.col("fields.customerId"), MAX_ID)
    base_spec = _write(items, "customerId", "warehouseId", "items")
    return _RouteSpec(
        base_spec.arguments | {"customer_id": customer_id},
        base_spec.faults + error_rules,
    )


_ROUTE_SPECS = {
    "health": lambda: _RouteSpec({}, []),
    "customer_orders": _customer_orders_spec,
    "availability": _availability_spec,
    "best_selling": _best_selling_spec,
    "reserve": _reserve_spec,
    "create_order": _create_order_spec,
}
