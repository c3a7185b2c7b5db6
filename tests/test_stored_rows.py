"""Test that jobs do not materialize unnecessary intermediate rows."""

import pytest

from stockwright.jobs import JOBS
from stockwright.operators import edits
from stockwright.plans.models import recommendations
from stockwright.sources.scratch import materialize, row_count
from tests.tables import assert_same_rows


@pytest.fixture
def rows_stored_by(monkeypatch):
    """Return a function that patches a module's `materialize` to record row counts in a list."""

    def track_row_counts(module):
        row_counts = []

        def materialize_and_count(df):
            row_counts.append(row_count(materialized_df := materialize(df)))
            return materialized_df

        monkeypatch.setattr(module, "materialize", materialize_and_count)
        return row_counts

    return track_row_counts


def test_candidates_are_ranked_without_materialization(
    spark, make_store, rows_stored_by, tiny_limits
):
    customer_ids = range(1, 21)
    purchased_ids = [2, 3, 7]
    input_dir = make_store(
        customers=[{}] * len(customer_ids),
        products=[{"category_id": n % 3} for n in range(1, 61)],
        shop_orders=[{"customer_id": n, "status": "paid"} for n in customer_ids],
        order_items=[
            {"order_id": n, "product_id": product}
            for n in customer_ids
            for product in purchased_ids
        ],
    )
    row_counts = rows_stored_by(recommendations)
    recommended_ids = [
        product for product in range(1, 14) if product not in purchased_ids
    ]
    expected = [
        (n, rank, product)
        for n in customer_ids
        for rank, product in enumerate(recommended_ids, 1)
    ]
    assert_same_rows(JOBS["recommend_products"](spark, input_dir), expected)
    assert max(row_counts) == len(expected)


def test_only_potential_duplicates_are_materialized_twice(
    spark, make_store, rows_stored_by
):
    item_keys = [(order, product) for order in range(1, 51) for product in range(1, 5)]
    item_keys += [(1, 1), (2, 9), (2, 9)]
    input_dir = make_store(
        categories=[{}],
        warehouses=[{}],
        customers=[{}],
        products=[{"sku": f"SKU-{n}"} for n in range(4)],
        shop_orders=[{}] * 50,
        order_items=[
            {"order_id": order, "product_id": product} for order, product in item_keys
        ],
    )
    row_counts = rows_stored_by(edits)
    rejected_df = JOBS["enforce_store_constraints"](spark, input_dir).select(
        "row_id", "sqlstate"
    )
    assert_same_rows(rejected_df, [(201, "23505"), (202, "23503"), (203, "23503")])
    assert sum(row_counts) < 1.5 * len(item_keys)
