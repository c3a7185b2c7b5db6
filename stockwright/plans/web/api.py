"""Batch processing of logged web requests, from routing to the JSON response.

Responses are published as JSON Lines directories: {"requestId":...,"status":...,"body":...}.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators import order_intake, sales, stock
from stockwright.operators import web_responses as responses
from stockwright.operators.joins import union_by_name
from stockwright.operators.web_requests import (
    WRITE_ROUTES,
    on_route,
    parse_web_requests,
)
from stockwright.plans.tables import build_intake_changes, read_stock_tables, run_intake
from stockwright.sources.feeds import filter_unprocessed
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store, append_rows, overwrite_rows

FEED_TABLE = "api_requests"


def validate_api_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route each web request and validate its format without querying the store tables.

    Rejected requests are published in full to `api_request_quarantine`, with the rejection reason.
    """
    store = Store(spark, data_dir, output_dir)
    feed = store.read(FEED_TABLE)
    requests = parse_web_requests(feed)
    requests = materialize(requests.select(*feed.columns, "route", "error.*"))
    rejected = requests.where(F.col("error_code").isNotNull()).drop("sqlstate")
    store.publish({"api_request_quarantine": overwrite_rows(rejected)})
    return requests.select("request_id", "route", "error_code")


def answer_availability_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer requests for a product's availability in a warehouse using the stored inventory."""
    store = Store(spark, data_dir, output_dir)
    lookups = parse_web_requests(store.read(FEED_TABLE), "availability")
    response_df = responses.availability_responses(
        stock.look_up(lookups, read_stock_tables(store))
    )
    return _publish_reads(store, "availability_responses", response_df)


def answer_customer_order_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer requests for a customer's orders using the stored tables, newest order first."""
    store = Store(spark, data_dir, output_dir)
    response_df = responses.customer_order_responses(
        _materialize_parsed_requests(store.read(FEED_TABLE), "customer_orders"),
        *store.read_all("customers", "shop_orders", "order_items"),
    )
    return _publish_reads(store, "customer_order_responses", response_df)


def answer_best_selling_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer all best-seller requests in one pass over the order lines, regardless of date range.

    Returns one row per request and rank. A request with an error or no sales yields a single row
    with rank 0.
    """
    store = Store(spark, data_dir, output_dir)
    reports = _build_ranked_reports(
        store, _materialize_parsed_requests(store.read(FEED_TABLE), "best_selling")
    )
    json_lines = responses.as_json_lines(responses.best_seller_responses(reports))
    store.publish(
        {"best_selling_responses": overwrite_rows(json_lines, file_format="text")}
    )
    rankings = reports.select(
        "request_id", "error.error_code", F.inline_outer("ranking")
    )
    rank = F.coalesce("sales_rank", F.lit(0)).alias("sales_rank")
    return rankings.select(
        "request_id",
        rank,
        "error_code",
        "product_id",
        "sku",
        "name",
        "units_sold",
        "revenue",
    )


def answer_write_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process reservation and order web requests against a shared inventory.

    Table changes and responses are published together, and already processed requests are skipped.
    Returns all outcomes to date: the stock available after a reservation, or the new order's id.
    """
    store = Store(spark, data_dir, output_dir)
    requests = _materialize_parsed_requests(
        filter_unprocessed(store, "write_log", store.read(FEED_TABLE)), *WRITE_ROUTES
    )
    intake = run_intake(store, responses.build_write_calls(requests))
    response_df = responses.write_responses(requests, intake.decisions)
    log = _publish_writes(store, "write", intake, response_df)
    parsed_body = F.from_json("body", "quantityAvailable bigint, orderId bigint")
    return log.select(
        "request_id",
        "http_status",
        "error_code",
        parsed_body["quantityAvailable"].alias("quantity_available"),
        parsed_body["orderId"].alias("order_id"),
    )


def replay_api_traffic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the web request log in request_id order and build a full response for each request.

    Availability lookups and order listings reflect reservations and orders from earlier requests.
    New orders are pending, so they do not affect best-seller reports. Table changes and responses
    are published together, and already processed requests are skipped.
    """
    store = Store(spark, data_dir, output_dir)
    requests = _materialize_parsed_requests(
        filter_unprocessed(store, "replay_log", store.read(FEED_TABLE))
    )
    write_requests = requests.where(on_route(*WRITE_ROUTES))
    intake = run_intake(store, responses.build_write_calls(write_requests))

    lookups = requests.where(on_route("availability"))
    availability = stock.adjust_for_prior_reservations(
        stock.look_up(lookups, read_stock_tables(store)),
        intake.lines,
        union_by_name([lookups, intake.lines]),
    )
    order_responses = responses.customer_order_responses(
        requests.where(on_route("customer_orders")),
        *store.read_all("customers", "shop_orders", "order_items"),
        created=sales.with_item_count(
            intake.new_rows.shop_orders, intake.new_rows.order_items
        ),
    )
    response_dfs = [
        responses.static_responses(
            requests.where(on_route("health") | F.col("route").isNull())
        ),
        responses.write_responses(write_requests, intake.decisions),
        responses.availability_responses(availability),
        responses.best_seller_responses(_build_ranked_reports(store, requests)),
        order_responses,
    ]
    log = _publish_writes(store, "replay", intake, union_by_name(response_dfs))
    return log.withColumnRenamed("body", "response")


def _materialize_parsed_requests(raw_requests: DataFrame, *routes: str) -> DataFrame:
    """Parse and materialize requests for jobs that read them more than once."""
    requests = parse_web_requests(raw_requests, *routes)
    return materialize(requests.drop("http_method", "url_path", "url_query", "body"))


def _build_ranked_reports(store: Store, requests: DataFrame) -> DataFrame:
    reports = responses.validate_report_requests(
        requests.where(on_route("best_selling"))
    )
    orders, items, products = store.read_all("shop_orders", "order_items", "products")
    return responses.with_ranking(
        reports, responses.build_rankings(reports, orders, items, products)
    )


def _publish_reads(store: Store, table: str, response_df: DataFrame) -> DataFrame:
    """Publish responses as JSON Lines, then return them with a null body for failed requests."""
    response_df = materialize(response_df)
    store.publish(
        {
            table: overwrite_rows(
                responses.as_json_lines(response_df), file_format="text"
            )
        }
    )
    success_body = F.when(F.col("error_code").isNull(), F.col("body")).alias("response")
    return response_df.select("request_id", "http_status", "error_code", success_body)


def _publish_writes(
    store: Store, prefix: str, intake: order_intake.IntakeResult, response_df: DataFrame
) -> DataFrame:
    """Publish the intake's table changes together with the responses and return the full log."""
    response_df = materialize(response_df)
    log_changes = {
        f"{prefix}_log": append_rows(response_df),
        f"{prefix}_responses": append_rows(
            responses.as_json_lines(response_df), file_format="text"
        ),
    }
    store.publish(build_intake_changes(store, intake) | log_changes)
    return store.read(f"{prefix}_log")
