"""Test graph jobs against Python references. Pair and itemset counts are checked against SQL elsewhere."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from stockwright.operators import baskets as basket_operators
from stockwright.operators.components import connected_components
from stockwright.operators.pooling import pooled_shares
from stockwright.plans.baskets import affinity
from stockwright.session import BASKET_WIDTH, SLICE_ROWS, TASK_ROWS
from stockwright.sources.scratch import materialize
from tests.tables import assert_same_rows, run_reference_sql, read_tables, tuples


def count_baskets(data_dir):
    """Return basket counts per product and per ordered product pair."""
    tables = read_tables(data_dir)
    baskets = defaultdict(set)
    statuses = {order["order_id"]: order["status"] for order in tables["shop_orders"]}
    for line in tables["order_items"]:
        if statuses.get(line["order_id"]) in ("paid", "shipped", "delivered"):
            baskets[line["order_id"]].add(line["product_id"])
    product_counts = Counter(
        product for basket in baskets.values() for product in basket
    )
    return product_counts, Counter(
        pair for basket in baskets.values() for pair in permutations(basket, 2)
    )


def find_connected_components(edges):
    neighbours, components = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(neighbours):
        frontier = {root} - components.keys()
        while frontier:
            components.update(dict.fromkeys(frontier, root))
            frontier = set().union(*map(neighbours.get, frontier)) - components.keys()
    return components


def make_basket_store(make_store, baskets):
    lines = [
        {"order_id": order_id, "product_id": product}
        for order_id, basket in enumerate(baskets, 1)
        for product in basket
    ]
    return make_store(
        shop_orders=[{"status": "paid"}] * len(baskets), order_items=lines
    )


def test_affinity_groups_match_reference(spark, data_dir):
    product_counts, pair_counts = count_baskets(data_dir)
    groups = find_connected_components(
        pair
        for pair, n in pair_counts.items()
        if n >= 3 and 20 * n >= max(map(product_counts.get, pair))
    )
    group_sizes = Counter(groups.values())
    expected = [
        (product, group, group_sizes[group]) for product, group in groups.items()
    ]
    assert_same_rows(affinity.product_affinity_groups(spark, data_dir), expected)


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = random.Random(5).sample(range(-300, 300), 600)
    edges = [*zip(nodes[:399], nodes[1:400]), *zip(nodes[400:449], nodes[401:450])]
    edges += [(nodes[450], leaf) for leaf in nodes[451:]]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert dict(tuples(components_df)) == find_connected_components(edges)


def test_basket_rank_matches_reference_pagerank(spark, data_dir):
    _, pair_counts = count_baskets(data_dir)
    out_weights = Counter()
    partner_counts = Counter(product for product, _ in pair_counts)
    for (product, _), weight in pair_counts.items():
        out_weights[product] += weight
    scores = dict.fromkeys(out_weights, 1 / len(out_weights))
    for _ in range(20):
        previous_scores, scores = scores, dict.fromkeys(
            out_weights, 0.15 / len(out_weights)
        )
        for (src, dst), weight in pair_counts.items():
            scores[dst] += 0.85 * previous_scores[src] * weight / out_weights[src]
    expected = [
        (product, partner_counts[product], score) for product, score in scores.items()
    ]
    assert_same_rows(affinity.product_basket_rank(spark, data_dir), expected)


@pytest.mark.parametrize("name", ["products_bought_together", "frequent_product_sets"])
def test_wide_baskets_are_counted_exactly(spark, sample_dir, configure, name):
    configure({BASKET_WIDTH.key: 4})
    assert_same_rows(
        getattr(affinity, name)(spark, sample_dir), run_reference_sql(name, sample_dir)
    )


def test_very_wide_baskets_avoid_pair_explosion(spark, make_store):
    wide_basket = range(60_000)
    store_dir = make_basket_store(
        make_store, [wide_basket, wide_basket, [7, 9], [9, 70_000]]
    )
    pairs_df = affinity.products_bought_together(spark, store_dir)
    assert tuples(pairs_df, "product_a", "product_b", "pair_orders") == [(7, 9, 3)]


def test_probe_count_is_bounded_for_hot_products_in_wide_baskets(
    spark, make_store, configure, monkeypatch
):
    configure({BASKET_WIDTH.key: 4})
    probe_counts = []
    original_probes = basket_operators._probes

    def spy_probes(*args):
        probe_counts.append(original_probes(*args).count())
        return original_probes(*args)

    monkeypatch.setattr(basket_operators, "_probes", spy_probes)
    store_dir = make_basket_store(
        make_store, [[0, 1, *range(9 * n, 9 * n + 8)] for n in range(1, 201)]
    )
    pairs_df = affinity.products_bought_together(spark, store_dir)
    assert tuples(pairs_df, "product_a", "product_b", "pair_orders") == [(0, 1, 200)]
    assert sum(probe_counts) <= 200 * 45


def test_counts_partners_in_very_wide_basket_without_pair_explosion(spark, make_store):
    store_dir = make_basket_store(
        make_store, [range(60_000), [7, 9], [9, 70_000], [80_000]]
    )
    ranks_df = affinity.product_basket_rank(spark, store_dir, iterations=1)
    assert Counter(tuples(ranks_df, "partner_count")) == {
        (59_999,): 59_999,
        (60_000,): 1,
        (1,): 1,
    }


def test_overlapping_wide_baskets_are_expanded_once(spark, configure, monkeypatch):
    configure({BASKET_WIDTH.key: 4})
    rng = random.Random(2)
    narrow_baskets = [rng.sample(range(350), rng.randint(2, 4)) for _ in range(300)]
    baskets = [range(200), range(100, 290), range(150, 300), *narrow_baskets]
    rows = [
        (order_id, product)
        for order_id, basket in enumerate(baskets)
        for product in basket
    ]
    items_df = spark.createDataFrame(rows, "order_id long, product_id long")
    items_df = materialize(basket_operators.with_basket_size(items_df))
    expansion_counts = []
    original_expand = basket_operators._beyond_widest

    def spy_expand(other_baskets_df, bitmaps):
        expansion_counts.append(other_baskets_df.where("width > 4").count())
        return original_expand(other_baskets_df, bitmaps)

    monkeypatch.setattr(basket_operators, "_beyond_widest", spy_expand)
    partner_counts_df = basket_operators.count_partners(
        items_df, basket_operators.build_product_profiles(items_df)
    )
    pairs = {pair for basket in baskets for pair in permutations(basket, 2)}
    assert dict(tuples(partner_counts_df)) == Counter(product for product, _ in pairs)
    assert sum(expansion_counts) == 4


def test_pooling_does_not_shuffle_by_order_id(spark, configure, capsys):
    configure({TASK_ROWS.key: 20, "spark.sql.autoBroadcastJoinThreshold": -1})
    items_df = spark.range(600).selectExpr(
        "id div 3 order_id", "id % 6 product_id", "3 width"
    )
    with pooled_shares(materialize(items_df)) as aggregate_shares:
        totals_df = aggregate_shares(
            spark.range(6).selectExpr("id product_id", "double(id) share")
        )
        assert tuples(totals_df) == [(n, 300 if n < 3 else 1200) for n in range(6)]
        totals_df.select("*").explain()
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "ENSURE_REQUIREMENTS" in line
    ]
    assert len(shuffles) == 3 and not any("order_id" in line for line in shuffles)


@pytest.mark.parametrize("width", [4, 128])
def test_ranks_are_independent_of_partitioning(spark, make_store, configure, width):
    rng = random.Random(3)
    narrow_baskets = [
        [0, *rng.sample(range(1, 90), rng.randint(1, 3))] for _ in range(150)
    ]
    store_dir = make_basket_store(
        make_store, [range(20, 60), range(50, 58), *narrow_baskets]
    )
    expected = tuples(affinity.product_basket_rank(spark, store_dir, iterations=2))
    partner_counts = Counter(product for product, _ in count_baskets(store_dir)[1])
    assert {product: count for product, count, _ in expected} == partner_counts
    configure({TASK_ROWS.key: 20, SLICE_ROWS.key: 16, BASKET_WIDTH.key: width})
    assert_same_rows(
        affinity.product_basket_rank(spark, store_dir, iterations=2), expected
    )
