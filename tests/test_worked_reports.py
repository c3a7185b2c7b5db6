"""Test reports against hand-calculated results for five synthetic orders at a month boundary."""

from datetime import UTC, date, datetime, timedelta
from hashlib import sha256

import pytest

from stockwright.jobs import JOBS
from tests.tables import assert_same_rows, write_tables

MAY, JUNE = date(2026, 5, 1), date(2026, 6, 1)


def at(hours):
    """Return the timestamp the given number of hours after 2026-05-31 23:00 UTC."""
    return datetime(2026, 5, 31, 23, tzinfo=UTC) + timedelta(hours=hours)


def rows(columns, *values):
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


TABLES = {
    "warehouses": rows("is_active", [True], [True], [False]),
    "customers": [{}, {}, {}],
    "products": rows(
        "category_id price is_active", (1, 10, True), (2, 4, True), (1, 1, False)
    ),
    "inventory": rows(
        "product_id warehouse_id quantity_on_hand quantity_reserved",
        *[(1, 1, 10, 2), (1, 2, 3, 0), (1, 3, 50, 0), (2, 1, 4, 4), (3, 1, 7, 0)],
    ),
    "shop_orders": rows(
        "customer_id warehouse_id status total_amount created_at",
        (1, 1, "delivered", 24, at(0)),
        (1, 1, "paid", 30, at(1)),
        (2, 2, "cancelled", 8, at(2)),
        (2, 2, "shipped", 10, at(3)),
        (3, 1, "pending", 4, at(4)),
    ),
    "order_items": rows(
        "order_id product_id quantity unit_price",
        *[(1, 1, 2, 8), (1, 2, 2, 4), (2, 1, 1, 10), (2, 1, 2, 10)],
        *[(3, 1, 1, 8), (4, 1, 1, 10), (5, 2, 1, 4)],
    ),
    "order_status_history": rows(
        "order_id old_status new_status changed_at",
        (1, None, "pending", at(0)),
        (1, "pending", "paid", at(0.5)),
        (2, None, "pending", at(1)),
        (3, None, "pending", at(2)),
        (3, "pending", "paid", at(3)),
        (4, None, "shipped", at(3)),
        (5, None, "pending", at(4)),
        (1, "paid", "shipped", at(5)),
        (3, "paid", "cancelled", at(6)),
        (1, "shipped", "delivered", at(7)),
        (2, "pending", "paid", at(26)),
    ),
}

EXPECTED = {
    "sales_rollup": [
        *[(MAY, 1, 1, 2, 16, 1), (MAY, 1, 2, 2, 8, 1), (JUNE, 1, 1, 3, 30, 1)],
        *[(JUNE, 2, 1, 1, 10, 1), (MAY, 1, None, 4, 24, 1), (JUNE, 1, None, 3, 30, 1)],
        *[(JUNE, 2, None, 1, 10, 1), (MAY, None, 1, 2, 16, 1), (MAY, None, 2, 2, 8, 1)],
        *[(JUNE, None, 1, 4, 40, 2), (None, 1, 1, 5, 46, 2), (None, 1, 2, 2, 8, 1)],
        *[
            (None, 2, 1, 1, 10, 1),
            (MAY, None, None, 4, 24, 1),
            (JUNE, None, None, 4, 40, 2),
        ],
        *[
            (None, 1, None, 7, 54, 2),
            (None, 2, None, 1, 10, 1),
            (None, None, 1, 6, 56, 3),
        ],
        *[(None, None, 2, 2, 8, 1), (None, None, None, 8, 64, 3)],
    ],
    "order_funnel": [
        (1, MAY, 1, 1, 1, 1, 0, 0),
        (1, JUNE, 2, 1, 0, 0, 0, 0),
        (2, JUNE, 2, 2, 1, 0, 1, 1),
    ],
    "time_in_status": [
        (1, "pending", 2, 45_900, 1800, 90_000, 90_000),
        (1, "paid", 1, *[16_200] * 4),
        (1, "shipped", 1, *[7200] * 4),
        (2, "pending", 1, *[3600] * 4),
        (2, "paid", 1, *[10_800] * 4),
    ],
    "stock_movement_ledger": [
        (1, 1, 1, at(0), "reserve", 2, 2, 0),
        (3, 1, 1, at(1), "reserve", 3, 5, 0),
        (8, 1, 1, at(5), "ship", 2, 3, 2),
        (1, 2, 1, at(0), "reserve", 2, 2, 0),
        (7, 2, 1, at(4), "reserve", 1, 3, 0),
        (8, 2, 1, at(5), "ship", 2, 1, 2),
        (4, 1, 2, at(2), "reserve", 1, 1, 0),
        (9, 1, 2, at(6), "release", 1, 0, 0),
    ],
    "price_history": [
        (1, 1, 8, at(0), at(1), 1, 2),
        (1, 2, 10, at(1), at(2), 2, 0),
        (1, 3, 8, at(2), at(3), 1, 2),
        (1, 4, 10, at(3), None, 1, 0),
        (2, 1, 4, at(0), None, 2, 0),
    ],
    "product_abc_classes": [
        (1, 56, 1, 0.875, "A"),
        (2, 8, 2, 1, "B"),
        (3, 0, 3, None, "C"),
    ],
    "customer_value": [(1, 2, 54, at(1), 1, 3, 3), (2, 1, 10, at(3), 3, 1, 1)],
    "customer_cohort_retention": [
        (MAY, 0, 1, 1, 1, 24),
        (MAY, 1, 1, 1, 1, 30),
        (JUNE, 0, 1, 1, 1, 10),
    ],
    "status_snapshot_diff": [
        (1, "paid", "delivered", at(7)),
        (2, None, "paid", at(26)),
        (3, None, "cancelled", at(6)),
        (4, None, "shipped", at(3)),
        (5, None, "pending", at(4)),
    ],
    "inventory_valuation": [
        (1, 1, 2, 107, 20, 7),
        (1, 2, 1, 16, 16, 0),
        (2, 1, 1, 30, 0, 0),
        (3, 1, 1, 500, 0, 500),
    ],
    "assortment_gaps": [(2, 1, "sold_out", 0, None), (2, 2, "not_stocked", 0, None)],
    "alternative_warehouses": [(2, 1, 1, 2), (5, 1, 0, None)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("job_name", EXPECTED)
def test_report_matches_expected_rows(result_of, folder, job_name):
    assert_same_rows(result_of(job_name, folder), EXPECTED[job_name])


def test_end_of_day_order_backlog(spark, folder):
    condition = (
        "warehouse_id = 1 AND backlog_date BETWEEN '2026-05-30' AND '2026-06-02'"
    )
    assert_same_rows(
        JOBS["daily_order_backlog"](spark, folder)
        .where(condition)
        .drop("warehouse_id"),
        [
            (date(2026, 5, 30), 0, 0, 0),
            (date(2026, 5, 31), 0, 1, 24),
            (date(2026, 6, 1), 2, 0, 34),
            (date(2026, 6, 2), 1, 1, 34),
        ],
    )


def test_stock_cover_and_transfers_include_order_at_window_start(spark, folder):
    as_of = at(28 * 24)
    assert_same_rows(
        JOBS["stock_cover"](spark, folder, as_of),
        [(1, 1, 5, 8, 44.8, 0), (1, 2, 1, 3, 84, 0), (2, 1, 2, 0, 0, 2)],
    )
    assert_same_rows(
        JOBS["plan_stock_transfers"](spark, folder, as_of, periods=2),
        [(1, 1, 1, 2, 1), (1, 1, 2, None, 1), (2, 1, 1, None, 4)],
    )


def test_checksum_for_single_order_day(spark, folder):
    digest = sha256(b"1|1|1|delivered|2400|1780268400000000").hexdigest()
    checksums_df = JOBS["order_checksums"](spark, folder).where("order_count = 1")
    assert_same_rows(checksums_df, [(date(2026, 5, 31), 1, int(digest[:15], 16))])
