"""Batch jobs produce the same decisions and published tables as sequential request processing."""

from collections import defaultdict
from datetime import UTC, datetime

import pytest

from stockwright.functions.times import AS_OF
from stockwright.plans.serving import mixed, orders, reservations, statuses
from stockwright.session import QUEUE_ROWS, SLICE_ROWS
from stockwright.sources.store import Store
from tests.sequential import SequentialShop, try_call, parse_order_payload
from tests.sequential_web import ERRORS
from tests.tables import assert_same_rows, tuples


def get_sqlstates(decisions):
    return {decision["sqlstate"] for decision in decisions}


def serve_mixed(shop):
    handlers = {"reserve": shop.serve_reservation, "order": shop.serve_order}
    requests = shop.feed("status_requests") + shop.feed("stock_requests", *handlers)
    requests.sort(key=lambda request: request["request_id"])
    return [
        handlers.get(request.get("kind"), shop.serve_status)(request)
        for request in requests
    ]


def test_reserve_stock(spark, data_dir, output_dir):
    shop = SequentialShop(data_dir)
    expected = shop.serve_reservations()
    assert get_sqlstates(expected) == {None, "22023", "P0002", "JD002", "JD001"}
    assert_same_rows(reservations.reserve_stock(spark, data_dir, output_dir), expected)
    shop.assert_published(Store(spark, output_dir))


def test_rejected_reservations_include_error_message_and_status(spark, data_dir):
    expected = [
        (row["request_id"], row["sqlstate"], *ERRORS[row["sqlstate"]], row["message"])
        for row in SequentialShop(data_dir).serve_reservations()
        if not row["ok"]
    ]
    assert_same_rows(
        reservations.classify_reservation_errors(spark, data_dir), expected
    )


def test_availability_lookups_reflect_prior_reservations(spark, data_dir):
    shop, expected = SequentialShop(data_dir), []
    for request in shop.feed("stock_requests", "check", "reserve"):
        key = request["product_id"], request["warehouse_id"]
        if request["kind"] == "reserve":
            shop.serve_reservation(request)
        elif quantities := try_call(shop.look_up, *key)[0]:
            expected.append((request["request_id"], *key, *quantities))
    assert_same_rows(
        reservations.availability_between_reservations(spark, data_dir), expected
    )


def test_unmet_demand(spark, data_dir):
    shop = SequentialShop(data_dir)
    initial_shop = SequentialShop(data_dir)
    reserved = defaultdict(int)
    rejected = defaultdict(list)
    for row in shop.serve_reservations():
        key = row["product_id"], row["warehouse_id"]
        if row["ok"]:
            reserved[key] += row["quantity"]
        elif row["sqlstate"] == "JD001":
            rejected[key].append(row)
    expected = []
    for key, rows in rejected.items():
        units = sum(row["quantity"] for row in rows)
        lost_revenue = units * shop.products[key[0]]["price"]
        restock = reserved[key] + units - initial_shop.look_up(*key)[2]
        first_id = rows[0]["request_id"]
        expected.append(
            (*key, reserved[key], len(rows), units, first_id, lost_revenue, restock)
        )
    assert_same_rows(reservations.unmet_demand(spark, data_dir), expected)


def test_order_payload_validation_reports_first_error(spark, data_dir, output_dir):
    requests = SequentialShop(data_dir).feed("stock_requests", "order")
    expected = [
        (request["request_id"], *parse_order_payload(request)[:3])
        for request in requests
    ]
    assert len({error for _, error, _, _ in expected}) == 7
    assert_same_rows(
        orders.validate_order_payloads(spark, data_dir, output_dir), expected
    )
    quarantine_df = Store(spark, output_dir).read("order_payload_quarantine")
    invalid_rows = [
        (request_id, "22023") for request_id, error, _, _ in expected if error
    ]
    assert tuples(quarantine_df, "request_id", "sqlstate") == invalid_rows


def test_create_orders(spark, data_dir, output_dir):
    shop = SequentialShop(data_dir)
    expected = shop.serve_orders()
    assert get_sqlstates(expected) >= {None, "22023", "P0002", "JD002", "JD001"}
    assert_same_rows(orders.create_orders(spark, data_dir, output_dir), expected)
    shop.assert_published(Store(spark, output_dir))


def test_created_order_lines(spark, data_dir):
    shop = SequentialShop(data_dir)
    created = {row["order_id"]: row for row in shop.serve_orders() if row["ok"]}
    expected = [
        created[line["order_id"]]
        | line
        | {"line_total": line["quantity"] * line["unit_price"]}
        for line in shop.tables["order_items"]
        if "available_after" in line
    ]
    assert_same_rows(orders.created_order_lines(spark, data_dir), expected)


def test_update_order_statuses(spark, data_dir, output_dir):
    shop = SequentialShop(data_dir)
    expected = shop.serve_statuses()
    assert get_sqlstates(expected) == {
        None,
        "22023",
        "P0002",
        "JD003",
        "22000",
        "23514",
    }
    assert_same_rows(
        statuses.update_order_statuses(spark, data_dir, output_dir), expected
    )
    shop.assert_published(Store(spark, output_dir))


def test_inventory_after_status_updates(spark, data_dir):
    shop = SequentialShop(data_dir)
    initial_stock = SequentialShop(data_dir).stock
    shop.serve_statuses()
    expected = []
    for key, row in shop.stock.items():
        on_hand = row["quantity_on_hand"]
        reserved = row["quantity_reserved"]
        shipped = initial_stock[key]["quantity_on_hand"] - on_hand
        released = initial_stock[key]["quantity_reserved"] - reserved - shipped
        expected.append(
            (*key, released, shipped, on_hand, reserved, on_hand - reserved)
        )
    assert_same_rows(statuses.inventory_after_status_updates(spark, data_dir), expected)


def test_expire_pending_orders(spark, data_dir, output_dir):
    shop, expected = SequentialShop(data_dir), []
    sorted_orders = sorted(
        shop.orders.values(), key=lambda row: (row["created_at"], row["order_id"])
    )
    for order in sorted_orders:
        if order["status"] == "pending" and order["created_at"] < datetime(
            2026, 9, 10, tzinfo=UTC
        ):
            _, sqlstate, _ = try_call(
                shop.change_status, order["order_id"], "cancelled", AS_OF
            )
            released = 0 if sqlstate else sum(shop.units[order["order_id"]].values())
            expected.append(
                (order["order_id"], order["warehouse_id"], sqlstate, released)
            )
    assert_same_rows(
        statuses.expire_pending_orders(spark, data_dir, output_dir), expected
    )
    shop.assert_published(Store(spark, output_dir))


def test_replay_mixed_requests(spark, data_dir, output_dir):
    shop = SequentialShop(data_dir)
    assert_same_rows(
        mixed.replay_mixed_requests(spark, data_dir, output_dir), serve_mixed(shop)
    )
    shop.assert_published(Store(spark, output_dir))


SERVING_JOBS = [
    (reservations.reserve_stock, SequentialShop.serve_reservations),
    (orders.create_orders, SequentialShop.serve_orders),
    (statuses.update_order_statuses, SequentialShop.serve_statuses),
    (mixed.replay_mixed_requests, serve_mixed),
]


@pytest.mark.parametrize(("job", "serve"), SERVING_JOBS)
def test_jobs_are_correct_and_idempotent_with_oversized_queues(
    spark, messy_dir, output_dir, configure, job, serve
):
    queue_rows = 20 if job is reservations.reserve_stock else 150
    configure({SLICE_ROWS.key: 30, QUEUE_ROWS.key: queue_rows})
    shop = SequentialShop(messy_dir)
    expected = serve(shop)
    assert_same_rows(job(spark, messy_dir, output_dir), expected)
    assert_same_rows(job(spark, messy_dir, output_dir), expected)
    shop.assert_published(Store(spark, output_dir))
