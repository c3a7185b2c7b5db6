"""Tests that approximate aggregates stay within their documented error bounds."""

import math
from collections import defaultdict

from stockwright.plans.audits.profiles import approx_column_statistics
from stockwright.plans.reports.estimates import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
)
from stockwright.sources.schemas import STORE_SCHEMAS, get_column_names
from stockwright.sources.store import Store
from tests.tables import read_tables, tuples


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def get_sold_orders(tables):
    return {
        order["order_id"]: order | {"month": order["created_at"].date().replace(day=1)}
        for order in tables["shop_orders"]
        if order["status"] in ("paid", "shipped", "delivered")
    }


def test_column_statistics(spark, data_dir, output_dir):
    tables = read_tables(data_dir)
    rows = tuples(approx_column_statistics(spark, data_dir, output_dir))
    assert [row[:2] for row in rows] == sorted(
        (t, c) for t in STORE_SCHEMAS for c in get_column_names(t)
    )
    for table, column, row_count, null_count, estimate in rows:
        values = [row[column] for row in tables[table]]
        assert (row_count, null_count) == (len(values), values.count(None))
        assert is_within_tolerance(estimate, len(set(values) - {None}))
    assert tuples(Store(spark, output_dir).read("column_statistics")) == rows


def test_distinct_buyers(spark, data_dir):
    tables = read_tables(data_dir)
    buyers = defaultdict(list)
    cumulative_buyers = defaultdict(set)
    orders = get_sold_orders(tables)
    categories = {row["product_id"]: row["category_id"] for row in tables["products"]}
    for line in tables["order_items"]:
        if (order := orders.get(line["order_id"])) and line["product_id"] in categories:
            buyers[categories[line["product_id"]], order["month"]].append(
                order["customer_id"]
            )
    rows = tuples(approx_distinct_buyers(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(buyers)
    for category, month, line_count, monthly_estimate, cumulative_estimate in rows:
        cumulative_buyers[category].update(buyers[category, month])
        assert line_count == len(buyers[category, month])
        assert is_within_tolerance(monthly_estimate, len(set(buyers[category, month])))
        assert is_within_tolerance(
            cumulative_estimate, len(cumulative_buyers[category])
        )


def test_order_value_quantiles(spark, data_dir):
    totals = defaultdict(list)
    for order in get_sold_orders(read_tables(data_dir)).values():
        totals[order["warehouse_id"], order["month"]].append(order["total_amount"])
    rows = tuples(approx_order_value_quantiles(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(totals)
    for warehouse, month, count, *estimates in rows:
        values = sorted(totals[warehouse, month])
        assert count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in values[max(min_rank - 1, 0) : max_rank]
