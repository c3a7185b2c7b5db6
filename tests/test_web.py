"""Test that API responses match a sequential reference implementation."""

import json
from datetime import timedelta
from decimal import Decimal

from stockwright.plans.web import api
from stockwright.session import SLICE_ROWS
from stockwright.sources.store import Store
from tests.sequential_web import REQUEST_ERROR_CODES, SequentialWeb
from tests.tables import NOON, assert_same_rows, collect_dicts, tuples


def assert_same_body(body, expected):
    if not expected["error_code"]:
        assert body == expected["body"]
    elif expected["message"]:
        error_details = {name: expected[name] for name in ("message", "sqlstate")}
        assert body == {"error": {"code": expected["error_code"]} | error_details}
    else:
        assert body["error"].keys() == {"code", "message"}
        assert body["error"]["code"] == expected["error_code"]


def assert_written(spark, output_dir, table, expected_responses):
    responses = [
        json.loads(line) for (line,) in tuples(Store(spark, output_dir).read(table))
    ]
    responses.sort(key=lambda response: response["requestId"])
    for actual, expected in zip(responses, expected_responses, strict=True):
        assert (actual["requestId"], actual["status"]) == (
            expected["request_id"],
            expected["http_status"],
        )
        assert_same_body(actual["body"], expected)


def test_requests_are_routed_and_validated(spark, data_dir, output_dir):
    expected = [
        row if row["error_code"] in REQUEST_ERROR_CODES else row | {"error_code": None}
        for row in SequentialWeb(data_dir).serve()
    ]
    assert_same_rows(api.validate_api_requests(spark, data_dir, output_dir), expected)
    quarantine_df = Store(spark, output_dir).read("api_request_quarantine")
    rejected_rows = [row for row in expected if row["error_code"]]
    assert_same_rows(quarantine_df.select("request_id", "error_code"), rejected_rows)


def test_availability_responses(spark, data_dir, output_dir):
    expected = SequentialWeb(data_dir).serve("availability")
    assert_same_rows(
        api.answer_availability_requests(spark, data_dir, output_dir), expected
    )
    assert_written(spark, output_dir, "availability_responses", expected)


def test_customer_order_responses(spark, data_dir, output_dir):
    expected = SequentialWeb(data_dir).serve("customer_orders")
    assert_same_rows(
        api.answer_customer_order_requests(spark, data_dir, output_dir), expected
    )
    assert_written(spark, output_dir, "customer_order_responses", expected)


def test_skewed_customer_orders_are_listed_in_slices(
    spark, make_store, output_dir, configure
):
    configure({SLICE_ROWS.key: 16})
    list_request = {"http_method": "GET", "url_path": "/api/customers/1/orders"}
    body = '{"customerId":1,"warehouseId":1,"items":[{"productId":1,"quantity":1}]}'
    create_request = {"http_method": "POST", "url_path": "/api/orders", "body": body}
    input_dir = make_store(
        customers=[{}],
        products=[{}],
        warehouses=[{}],
        inventory=[{"quantity_on_hand": 5}],
        shop_orders=[
            {"created_at": NOON + timedelta(n * 7 % 50 - 25)} for n in range(200)
        ],
        api_requests=[list_request, create_request] * 3,
    )
    responses = tuples(
        api.replay_api_traffic(spark, input_dir, output_dir), "request_id", "response"
    )
    bodies = [json.loads(response) for _, response in responses]
    assert bodies == [row["body"] for row in SequentialWeb(input_dir).serve()]
    assert [len(body["orders"]) for body in bodies[::2]] == [200, 201, 202]


def test_best_seller_responses(spark, data_dir, output_dir):
    responses = SequentialWeb(data_dir).serve("best_selling")
    expected = []
    for row in responses:
        ranked_rows = [
            (
                row["request_id"],
                rank,
                None,
                *[*product.values()][:4],
                Decimal(product["revenue"]),
            )
            for rank, product in enumerate(row["body"].get("products", []), 1)
        ]
        expected += ranked_rows or [
            (row["request_id"], 0, row["error_code"], *[None] * 5)
        ]
    assert_same_rows(
        api.answer_best_selling_requests(spark, data_dir, output_dir), expected
    )
    assert_written(spark, output_dir, "best_selling_responses", responses)


def expected_writes(shop):
    return [
        row
        | {
            "quantity_available": row["body"].get("quantityAvailable"),
            "order_id": row["body"].get("orderId"),
        }
        for row in shop.serve("reserve", "create_order")
    ]


def test_reservations_and_orders_share_inventory(spark, data_dir, output_dir):
    shop = SequentialWeb(data_dir)
    expected = expected_writes(shop)
    assert_same_rows(api.answer_write_requests(spark, data_dir, output_dir), expected)
    assert_written(spark, output_dir, "write_responses", expected)
    shop.assert_published(Store(spark, output_dir))


def test_write_requests_are_idempotent_across_restarts(spark, messy_dir, output_dir):
    shop = SequentialWeb(messy_dir)
    api.answer_write_requests(spark, messy_dir, output_dir)
    assert_same_rows(
        api.answer_write_requests(spark, messy_dir, output_dir), expected_writes(shop)
    )
    shop.assert_published(Store(spark, output_dir))


def test_replayed_reads_see_earlier_writes(spark, data_dir, output_dir):
    shop = SequentialWeb(data_dir)
    expected = shop.serve()
    replayed_df = api.replay_api_traffic(spark, data_dir, output_dir)
    assert_same_rows(replayed_df.drop("response"), expected)
    responses = {
        row["request_id"]: row["response"] for row in collect_dicts(replayed_df)
    }
    assert all(
        responses[row["request_id"]] == row["response"]
        for row in expected
        if row["body"]
    )
    assert_written(spark, output_dir, "replay_responses", expected)
    shop.assert_published(Store(spark, output_dir))
