"""Build responses to validated web requests.

Each response builder takes rows from `parse_web_requests` and returns one response per request:
(request_id, route, http_status, error_code, body). Bodies are JSON with camelCase keys, monetary
amounts as strings and timestamps in UTC. Errors have the body
{"error":{"code":...,"message":...,"sqlstate":...}}.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright import errors
from stockwright.functions.json import document, to_json_string
from stockwright.functions.refusals import as_web_error, reject_when
from stockwright.operators import sales
from stockwright.operators.joins import (
    join_skewed_to_aggregate,
    with_join_hint,
    union_by_name,
)
from stockwright.operators.ordered import with_window_columns, position, running_sum
from stockwright.operators.payloads import (
    duplicate_product_message,
    min_duplicate_product_id,
)
from stockwright.operators.web_requests import MAX_LIMIT, on_route
from stockwright.session import SLICE_ROWS
from stockwright.sources.schemas import STOCK_KEY
from stockwright.sources.scratch import materialize

DATE_RANGE_COLUMNS = ["start", "end"]


def is_valid() -> Column:
    return F.col("error").isNull()


def order_document(*leading_columns: str) -> Column:
    """Build the order document used in responses and exports. Requires `item_count`."""
    return document(
        *leading_columns,
        "order_id",
        "status",
        total_amount=F.col("total_amount").cast("string"),
        item_count=F.col("item_count"),
        created_at=F.col("created_at"),
    )


def as_json_lines(responses: DataFrame) -> DataFrame:
    """Serialize responses as JSON Lines: {"requestId":...,"status":...,"body":...}."""
    template = '{"requestId":%s,"status":%s,"body":%s}'
    line = F.format_string(template, "request_id", "http_status", "body")
    return responses.select(line.alias("value"))


def classify_rejections(decisions: DataFrame) -> DataFrame:
    """Select the rejected requests and map each `sqlstate` to an HTTP status and error code."""
    return (
        decisions.where(F.col("sqlstate").isNotNull())
        .withColumn("error", as_web_error(F.col("sqlstate"), F.col("message")))
        .select(
            "request_id", "sqlstate", "error.http_status", "error.error_code", "message"
        )
    )


def _with_rejection_error(requests: DataFrame, rejection: Column) -> DataFrame:
    """Set `error` from a store rejection, unless the request already failed validation."""
    rejection_error = as_web_error(
        F.col("_refusal.sqlstate"), F.col("_refusal.message")
    )
    return (
        requests.withColumn("_refusal", rejection)
        .withColumn("error", F.coalesce("error", rejection_error))
        .drop("_refusal")
    )


def _build_responses(
    requests: DataFrame, body: Column, status: Column | int = 200
) -> DataFrame:
    error_details = document(
        code=F.col("error.error_code"),
        message=F.col("error.message"),
        sqlstate=F.col("error.sqlstate"),
    )
    error_body = to_json_string(document(error=error_details), keep_nulls=False)
    return requests.select(
        "request_id",
        "route",
        F.coalesce("error.http_status", F.lit(status)).alias("http_status"),
        "error.error_code",
        F.when(is_valid(), body).otherwise(error_body).alias("body"),
    )


def static_responses(requests: DataFrame) -> DataFrame:
    """Build responses that need no data: health checks and requests with no matching route."""
    return _build_responses(
        requests, to_json_string(document(status=F.lit("ok"), database=F.lit("ok")))
    )


def availability_responses(lookup_results: DataFrame) -> DataFrame:
    """Build availability responses from the results of `stock.look_up`."""
    body = document(
        *STOCK_KEY, "quantity_on_hand", "quantity_reserved", "quantity_available"
    )
    return _build_responses(
        _with_rejection_error(lookup_results, F.struct("sqlstate", "message")),
        to_json_string(body),
    )


def customer_order_responses(
    requests: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    order_items: DataFrame,
    created: DataFrame | None = None,
) -> DataFrame:
    """Build responses that list all of a customer's orders, newest first.

    `created` holds additional orders with their `item_count` and the `request_id` that created
    them; these are visible only to later requests. Orders are sorted and serialized in slices, once
    per requested customer. A response is a single value, so it is built from those few slices.
    """
    requested_customers = materialize(
        customers.select("customer_id").join(
            requests.where(is_valid()).select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
    )
    stored_orders = orders.join(requested_customers, "customer_id", "left_semi")
    customer_orders = sales.with_item_count(
        stored_orders, order_items.join(stored_orders, "order_id", "left_semi")
    )
    customer_orders = customer_orders.withColumn("request_id", F.lit(None).cast("long"))
    if created is not None:
        new_orders = created.join(requested_customers, "customer_id", "left_semi")
        customer_orders = union_by_name(
            [customer_orders, new_orders.select(customer_orders.columns)]
        )

    size_bound = orders if created is None else union_by_name([orders, created])
    entries = F.sort_array(F.collect_list(F.struct("place", "request_id", "text")))
    order_lists = (
        _serialize_order_slices(customer_orders, size_bound)
        .groupBy("customer_id")
        .agg(entries.alias("entries"))
    )
    order_lists = requested_customers.withColumn("known", F.lit(True)).join(
        order_lists, "customer_id", "left"
    )

    def is_visible(entry: Column) -> Column:
        return entry["request_id"].isNull() | (
            entry["request_id"] < F.col("request_id")
        )

    orders_json = F.concat_ws(",", F.filter("entries", is_visible)["text"])
    unknown_customer_error = reject_when(
        F.col("known").isNull(),
        errors.NOT_FOUND,
        "customer %s does not exist",
        "customer_id",
    )
    return _build_responses(
        _with_rejection_error(
            join_skewed_to_aggregate(requests, order_lists, "customer_id"),
            unknown_customer_error,
        ),
        F.format_string('{"customerId":%s,"orders":[%s]}', "customer_id", orders_json),
    )


def _serialize_order_slices(orders: DataFrame, no_larger_than: DataFrame) -> DataFrame:
    """Serialize slices of each customer's consecutive orders as JSON `text`.

    An order with a `request_id` gets its own slice.
    """
    ranked = with_window_columns(
        orders,
        ["customer_id"],
        sales.latest_order_sort_keys(),
        no_larger_than=no_larger_than,
        place=position(),
        run=running_sum(F.col("request_id").isNotNull().cast("int")),
    )
    slice_id = F.floor(F.col("place") / SLICE_ROWS.get(orders.sparkSession))
    serialized = F.collect_list(
        F.struct("place", to_json_string(order_document()).alias("text"))
    )
    return ranked.groupBy("customer_id", slice_id, "run", "request_id").agg(
        F.min("place").alias("place"),
        F.concat_ws(",", F.sort_array(serialized)["text"]).alias("text"),
    )


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Set an `error` on best-seller requests whose start date is after their end date."""
    date_range_error = reject_when(
        F.col("start") > F.col("end"),
        errors.INVALID_ARGUMENT,
        "start date %s is after end date %s",
        *(F.col(name).cast("string") for name in DATE_RANGE_COLUMNS),
    )
    return _with_rejection_error(requests, date_range_error)


def build_rankings(
    reports: DataFrame, orders: DataFrame, order_items: DataFrame, products: DataFrame
) -> DataFrame:
    """Materialize a `ranking` of the top `MAX_LIMIT` products for each requested date range."""
    date_ranges = reports.where(is_valid()).select(DATE_RANGE_COLUMNS).distinct()
    product_sales = sales.sales_per_range(date_ranges, orders, order_items)
    ranking_entry = F.struct(
        "sales_rank", "product_id", "sku", "name", "units_sold", "revenue"
    )
    return materialize(
        sales.top_sellers(product_sales, DATE_RANGE_COLUMNS, MAX_LIMIT)
        .join(with_join_hint(products), "product_id", "left")
        .groupBy(DATE_RANGE_COLUMNS)
        .agg(F.sort_array(F.collect_list(ranking_entry)).alias("ranking"))
    )


def with_ranking(reports: DataFrame, rankings: DataFrame) -> DataFrame:
    """Add each valid report's `ranking`, truncated to its limit; null if nothing was sold."""
    truncated_ranking = F.when(is_valid(), F.slice("ranking", 1, F.col("limit")))
    return reports.join(rankings, DATE_RANGE_COLUMNS, "left").withColumn(
        "ranking", truncated_ranking
    )


def best_seller_responses(reports: DataFrame) -> DataFrame:
    """Build best-seller responses from the output of `with_ranking`."""

    def build_product_document(entry: Column) -> Column:
        fields = {
            name: entry[name] for name in ("product_id", "sku", "name", "units_sold")
        }
        return document(**fields, revenue=entry["revenue"].cast("string"))

    products = F.coalesce(F.transform("ranking", build_product_document), F.array())
    return _build_responses(
        reports,
        to_json_string(document(*DATE_RANGE_COLUMNS, "limit", products=products)),
    )


def build_write_calls(requests: DataFrame) -> DataFrame:
    """Convert valid reservation and order requests into calls for order intake."""
    duplicate_id = min_duplicate_product_id(F.col("items"))
    rejection = reject_when(
        duplicate_id.isNotNull(),
        errors.INVALID_ARGUMENT,
        "%s",
        duplicate_product_message(duplicate_id),
    )
    return requests.where(is_valid()).select(
        "request_id",
        "requested_at",
        on_route("create_order").alias("is_order"),
        "customer_id",
        "warehouse_id",
        "items",
        rejection.alias("refusal"),
    )


def write_responses(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Build responses to reservation and order requests from the order intake decisions."""
    outcomes = decisions.select(
        "request_id", "sqlstate", "message", "order_id", "remaining"
    )
    joined = requests.join(outcomes, "request_id", "left")
    joined = _with_rejection_error(joined, F.struct("sqlstate", "message"))
    line = F.get("items", 0)
    reservation = document(
        product_id=line["product_id"],
        warehouse_id=F.col("warehouse_id"),
        reserved_quantity=line["quantity"],
        quantity_available=F.col("remaining"),
    )
    is_order = on_route("create_order")
    body = F.when(is_order, to_json_string(document("order_id"))).otherwise(
        to_json_string(reservation)
    )
    return _build_responses(joined, body, F.when(is_order, 201).otherwise(200))
