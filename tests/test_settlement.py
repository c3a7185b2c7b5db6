"""Settlement rejects exactly the same requests as a sequential reference implementation."""

import random
from collections import Counter

import pytest

from stockwright.operators import settlement
from stockwright.session import QUEUE_ROWS, SLICE_ROWS
from stockwright.sources.scratch import materialize
from tests.tables import tuples

SCHEMA = (
    "turn long, tie long, warehouse_id long, subject_id long, measure int, "
    "change long, balance long, checked boolean"
)


def get_sequential_rejections(requests, balances):
    balances, rejected = Counter(balances), []
    for request_key, deltas in requests.items():
        if all(balances[account] + delta >= 0 for account, delta in deltas.items()):
            balances.update(deltas)
        else:
            rejected.append(request_key)
    return rejected


def get_settlement_rejections(spark, requests, balances):
    rows = [
        (*request_key, *account, 0, delta, balances[account], True)
        for request_key, deltas in requests.items()
        for account, delta in deltas.items()
    ]
    random.Random(0).shuffle(rows)
    postings_df = materialize(spark.createDataFrame(rows, SCHEMA))
    return tuples(settlement.settle(settlement.contested(postings_df)))


def generate_random_requests(seed, deltas):
    rng = random.Random(seed)
    balances = {
        (warehouse, item): rng.randint(-2, 60)
        for warehouse in range(3)
        for item in range(8)
    }
    requests = {}
    for index in range(400):
        warehouse = rng.choice([0, 0, 0, 0, 1, 1, 2])
        items = rng.choices(
            range(8), weights=[8, 1, 1, 1, 1, 1, 1, 1], k=rng.randint(1, 3)
        )
        requests[divmod(index, 2)] = {
            (warehouse, item): rng.choice(deltas) for item in items
        }
    return requests, balances


@pytest.mark.parametrize("queue_rows", [120, 1_000_000])
@pytest.mark.parametrize(
    "changes", [(-1, -1, -2, -7, -(2**31)), (-1, -2, -3, -7, 0, 2, 5)]
)
def test_random_requests_match_sequential_reference(
    spark, configure, changes, queue_rows
):
    configure({QUEUE_ROWS.key: queue_rows, SLICE_ROWS.key: 60})
    case = generate_random_requests(3, changes)
    assert (
        get_settlement_rejections(spark, *case)
        == get_sequential_rejections(*case)
        != []
    )


def test_dependent_request_chain_settles_within_queue_limit(
    spark, configure, monkeypatch
):
    configure({QUEUE_ROWS.key: 100})
    batch_sizes = []
    original_in_sequence = settlement._in_sequence

    def spy_in_sequence(pending_df, count):
        batch_sizes.append(pending_df.count())
        return original_in_sequence(pending_df, count)

    monkeypatch.setattr(settlement, "_in_sequence", spy_in_sequence)
    requests = {(n, 0): {(1, n): -1, (1, n + 1): -1} for n in range(150)}
    balances = {(1, n): 1 for n in range(151)}
    assert get_settlement_rejections(spark, requests, balances) == [
        (n, 0) for n in range(1, 150, 2)
    ]
    assert max(batch_sizes) <= 100


def test_independent_products_in_warehouse_add_no_materializations(
    spark, configure, monkeypatch
):
    configure({QUEUE_ROWS.key: 100})
    calls, rng = Counter(), random.Random(1)
    for product_count in (4, 40):
        monkeypatch.setattr(
            settlement,
            "materialize",
            lambda df: calls.update([product_count]) or materialize(df),
        )
        deltas = (rng.choice([-3, -2, 1, 2]) for _ in range(80 * product_count))
        requests = {
            (n, 0): {(1, n % product_count): delta} for n, delta in enumerate(deltas)
        }
        case = requests, {(1, product): 2 for product in range(product_count)}
        assert get_settlement_rejections(spark, *case) == get_sequential_rejections(
            *case
        )
    assert calls[40] == calls[4]


def test_accounts_with_sufficient_balance_are_not_queued(spark):
    rows = [
        (seq, 0, 1, item, 0, -1, 9 + item, True) for seq in range(10) for item in (0, 1)
    ]
    contested_df = settlement.contested(spark.createDataFrame(rows, SCHEMA))
    assert tuples(contested_df, "subject_id") == [(0,)] * 10
