"""Market basket analysis with exact co-occurrence counts for baskets of any size.

A basket is the set of products in a sold order, represented as (order_id, product_id) item rows.
Baskets with more than `BASKET_WIDTH` products are "wide"; all others are "narrow".
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.layout import task_count
from stockwright.operators.ordered import with_window_columns, position
from stockwright.operators.pooling import pooled_shares
from stockwright.operators.sales import sold_lines
from stockwright.session import BASKET_WIDTH, SLICE_ROWS
from stockwright.sources.scratch import materialize, release, row_count

PAIR = ["product_a", "product_b"]


def build_basket_items(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Materialize the distinct (order_id, product_id) rows of all sold orders."""
    return materialize(
        sold_lines(orders, order_items).select("order_id", "product_id").distinct()
    )


def count_baskets_per_product(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count("*").alias("order_count"))


def find_frequent_pairs(items: DataFrame, min_support: int) -> DataFrame:
    """Return pairs in at least `min_support` baskets, with `pair_orders`, `a_orders` and `b_orders`."""
    counts = materialize(
        count_baskets_per_product(items).where(F.col("order_count") >= min_support)
    )
    frequent_items = items.join(counts, "product_id", "left_semi")
    pairs = _count_with_min_support(
        _pair_occurrences(frequent_items, items, [], min_support), PAIR, min_support
    )
    pairs = pairs.withColumnRenamed("order_count", "pair_orders")
    for side in "ab":
        pairs = pairs.join(
            counts.toDF(f"product_{side}", f"{side}_orders"), f"product_{side}"
        )
    return pairs.select(*PAIR, "pair_orders", "a_orders", "b_orders")


def find_frequent_itemsets(
    items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Return itemsets of size 2 to `max_size` in at least `min_support` baskets, with `order_count`.

    Itemsets grow by one product per level, as in Apriori. Within a basket, two frequent itemsets
    that differ only in their last product form a candidate, so each level reduces to finding pairs
    that share a prefix.
    """
    counts = count_baskets_per_product(items).where(F.col("order_count") >= min_support)
    frequent_items = join_skewed_to_aggregate(items, counts, "product_id", "left_semi")
    prefix, results = [], []
    for size in range(2, max_size + 1):
        product_columns = [*prefix, *PAIR]
        occurrences = _pair_occurrences(frequent_items, items, prefix, min_support)
        itemsets = _count_with_min_support(occurrences, product_columns, min_support)
        if size < max_size:
            itemsets = materialize(itemsets)
            frequent_rows = occurrences.join(
                itemsets, product_columns, "left_semi"
            ).select("order_id", *product_columns)
            prefix = [*prefix, f"product_{size - 1}"]
            frequent_items = items = materialize(
                frequent_rows.toDF("order_id", *prefix, "product_id")
            )
        results.append(
            itemsets.select(F.array(*product_columns).alias("products"), "order_count")
        )
    return union_by_name(results)


def _count_with_min_support(
    occurrences: DataFrame, products: list[str], min_support: int
) -> DataFrame:
    counts = occurrences.groupBy(products).agg(F.count("*").alias("order_count"))
    return counts.where(F.col("order_count") >= min_support)


def _pair_occurrences(
    items: DataFrame,
    materialized_items: DataFrame,
    prefix: Sequence[str],
    min_support: int,
) -> DataFrame:
    """Return one row per basket and pair, complete for every pair that can reach `min_support`.

    Only narrow baskets, as measured in `materialized_items`, are fully exploded into pairs. Wide
    baskets are probed for candidates instead: the pairs from narrow baskets, plus the pairs that
    could be frequent in wide baskets alone.
    """
    basket_key = [*prefix, "order_id"]
    pair_key = [*prefix, *PAIR]
    basket_sizes = materialized_items.groupBy(basket_key).agg(
        F.count("*").alias("width")
    )
    wide_baskets = basket_sizes.where(
        F.col("width") > BASKET_WIDTH.get(items.sparkSession)
    )
    if wide_baskets.count() == 0:
        return _explode_pairs(items, basket_key)

    wide_baskets = materialize(wide_baskets)
    narrow_pairs = materialize(
        _explode_pairs(items.join(wide_baskets, basket_key, "left_anti"), basket_key)
    )
    wide_items = materialize(items.join(wide_baskets, basket_key))

    # Prefix filter: a pair in n baskets occurs in at least one outside both products' n - 1 widest.
    widest_first = Window.partitionBy(*prefix, "product_id").orderBy(
        F.desc("width"), "order_id"
    )
    widest_items = wide_items.withColumn("n", F.row_number().over(widest_first)).where(
        F.col("n") < min_support
    )
    remaining_items = materialize(
        wide_items.join(widest_items, [*basket_key, "product_id"], "left_anti")
    )
    candidates = (
        union_by_name(
            [narrow_pairs, _generate_pairs_by_block(remaining_items, basket_key)]
        )
        .select(pair_key)
        .distinct()
    )
    return union_by_name(
        [
            narrow_pairs,
            _match_pairs_to_wide_baskets(candidates, wide_items, list(prefix)),
        ]
    )


def _generate_pairs_by_block(items: DataFrame, basket_key: list[str]) -> DataFrame:
    """Generate wide-basket pairs with a self-join that limits each join key to two bounded blocks."""
    num_blocks = F.ceil(F.col("width") / BASKET_WIDTH.get(items.sparkSession))

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return items.select(
            *basket_key,
            F.col("product_id").alias(f"product_{side}"),
            F.pmod(F.xxhash64("product_id"), num_blocks).alias(f"block_{side}"),
            F.explode(F.sequence(F.lit(0), num_blocks - 1)).alias(
                f"block_{other_side}"
            ),
        )

    pairs = build_join_side("a", "b").join(
        build_join_side("b", "a"), [*basket_key, "block_a", "block_b"]
    )
    return pairs.where(F.col("product_a") < F.col("product_b"))


def _match_pairs_to_wide_baskets(
    candidates: DataFrame, wide: DataFrame, prefix: list[str]
) -> DataFrame:
    """Return one row per candidate pair and wide basket that contains it."""
    basket_key = [*prefix, "order_id"]
    probes = _probes(candidates, wide, prefix)
    return probes.join(
        _select_pair_side(wide, basket_key, "common"),
        [*basket_key, "product_common"],
        "left_semi",
    )


def _probes(candidates: DataFrame, wide: DataFrame, prefix: list[str]) -> DataFrame:
    """Join each pair to the wide baskets of its rarer product to avoid fan-out on popular products."""
    counts = materialize(wide.groupBy(*prefix, "product_id").count())
    for side in "ab":
        side_counts = counts.toDF(*prefix, f"product_{side}", f"wide_{side}")
        candidates = candidates.join(side_counts, [*prefix, f"product_{side}"])
    a = F.col("product_a")
    b = F.col("product_b")
    a_is_rarer = F.col("wide_a") <= F.col("wide_b")
    probe_columns = {
        "product_rare": F.when(a_is_rarer, a).otherwise(b),
        "product_common": F.when(a_is_rarer, b).otherwise(a),
    }
    rare_side = _select_pair_side(wide, [*prefix, "order_id"], "rare")
    return candidates.withColumns(probe_columns).join(
        rare_side, [*prefix, "product_rare"]
    )


def _select_pair_side(items: DataFrame, basket_key: list[str], side: str) -> DataFrame:
    return items.select(*basket_key, F.col("product_id").alias(f"product_{side}"))


def _explode_pairs(items: DataFrame, basket_key: list[str]) -> DataFrame:
    subsequent_products = F.slice("products", F.col("index") + 2, F.size("products"))
    return (
        items.groupBy(basket_key)
        .agg(F.sort_array(F.collect_list("product_id")).alias("products"))
        .select(
            *basket_key,
            "products",
            F.posexplode("products").alias("index", "product_a"),
        )
        .select(
            *basket_key, "product_a", F.explode(subsequent_products).alias("product_b")
        )
    )


def with_basket_size(items: DataFrame) -> DataFrame:
    """Add the basket size as `width`, dropping baskets with fewer than two products."""
    basket_sizes = items.groupBy("order_id").agg(F.count("*").alias("width"))
    return join_skewed_to_aggregate(
        items, basket_sizes.where(F.col("width") > 1), "order_id", "inner"
    )


def build_product_profiles(items: DataFrame) -> DataFrame:
    """Compute each product's basket count, edge weight and widest basket from `with_basket_size` rows."""
    return items.groupBy("product_id").agg(
        F.count("*").alias("order_count"),
        F.sum(F.col("width") - 1).alias("weight"),
        F.max(F.struct("width", "order_id")).alias("widest"),
    )


def count_partners(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Count the distinct other products that share a basket with each product, as `partner_count`."""
    in_wide_basket = F.col("widest.width") > BASKET_WIDTH.get(items.sparkSession)
    narrow_counts = _count_partners_from_lists(items, profiles, in_wide_basket)
    if profiles.where(in_wide_basket).isEmpty():
        return narrow_counts
    target_items = items.join(profiles.where(in_wide_basket), "product_id", "left_semi")
    bitmap_items = join_skewed_to_aggregate(
        items, target_items.select("order_id").distinct(), "order_id", "left_semi"
    )
    bitmaps = _build_basket_bitmaps(bitmap_items, profiles)
    return union_by_name(
        [
            narrow_counts,
            _count_partners_from_bitmaps(
                items, profiles.where(in_wide_basket), bitmaps
            ),
        ]
    )


def _count_partners_from_lists(
    items: DataFrame, profiles: DataFrame, in_wide_basket: Column
) -> DataFrame:
    """Compute `partner_count` for products that appear only in narrow baskets.

    Baskets are shuffled as arrays and exploded into pairs only in the task that counts them. To
    limit skew, the partners of a popular product are hashed into slices and counted separately.
    """
    spark = items.sparkSession
    num_slices = F.col("slices")
    required_slices = F.when(in_wide_basket, 0).otherwise(
        F.ceil(F.col("weight") / SLICE_ROWS.get(spark))
    )
    slice_overrides = profiles.select(
        "product_id", required_slices.alias("slices")
    ).where(num_slices != 1)
    pair_count = profiles.where(~in_wide_basket).agg(F.sum("weight")).first()[0] or 0

    def hash_to_slice(partner: Column) -> Column:
        return F.pmod(F.xxhash64(partner), num_slices)

    is_sliced = num_slices.isNotNull()
    slice_ids = F.when(
        is_sliced, F.array_distinct(F.transform("partners", hash_to_slice))
    )
    slice_partners = F.filter(
        "partners", lambda partner: hash_to_slice(partner) == F.col("slice")
    )
    return (
        items.where(F.col("width") <= BASKET_WIDTH.get(spark))
        .repartition(task_count(spark, row_count(items)), "order_id")
        .withColumn(
            "partners",
            F.collect_list("product_id").over(Window.partitionBy("order_id")),
        )
        .join(materialize(slice_overrides), "product_id", "left")
        .where(~num_slices.eqNullSafe(0))
        .withColumn("slice", F.explode_outer(slice_ids))
        .withColumn(
            "partners", F.when(is_sliced, slice_partners).otherwise(F.col("partners"))
        )
        .repartition(task_count(spark, pair_count), "product_id", "slice")
        .select("product_id", "slice", F.explode("partners").alias("partner"))
        .where(F.col("partner") != F.col("product_id"))
        .distinct()
        .groupBy("product_id")
        .agg(F.count("*").alias("partner_count"))
    )


def _count_partners_from_bitmaps(
    items: DataFrame, profiles: DataFrame, bitmaps: DataFrame
) -> DataFrame:
    """Compute `partner_count` for the products in `profiles` from the bitmaps of all their baskets.

    A product's partners are those in its widest basket, whose size is known, plus any additional
    bits set by its other baskets, so the widest basket is never expanded. Other wide baskets are
    expanded only for one representative (`leader`) of the products that share the same wide baskets.
    """
    is_wide = F.col("width") > BASKET_WIDTH.get(items.sparkSession)
    representatives = materialize(_find_representatives(items.where(is_wide)))
    widest_baskets = profiles.join(representatives, "product_id", "left").select(
        "product_id",
        F.coalesce("leader", "product_id").alias("leader"),
        F.col("widest.order_id").alias("widest_id"),
    )
    other_items = items.join(widest_baskets, "product_id").where(
        F.col("order_id") != F.col("widest_id")
    )

    representative_items = other_items.where(
        is_wide & (F.col("product_id") == F.col("leader"))
    )
    wide_words = _beyond_widest(representative_items, bitmaps).where(
        F.col("added") != 0
    )
    wide_words = materialize(
        wide_words.select("leader", "word", F.col("added").alias("bits"))
    )
    representative_counts = wide_words.groupBy("leader").agg(
        F.sum(F.bit_count("bits")).alias("partners")
    )

    widest_counts = profiles.select(
        "product_id", (F.col("widest.width") - 1).alias("partners")
    )
    wide_counts = join_skewed_to_aggregate(
        representatives, representative_counts, "leader", "inner"
    ).drop("leader")
    narrow_counts = (
        _beyond_widest(other_items.where(~is_wide), bitmaps)
        .join(wide_words, ["leader", "word"], "left")
        .select(
            "product_id", F.bit_count(_clear_bits("added", "bits")).alias("partners")
        )
    )
    partial_counts = union_by_name([widest_counts, wide_counts, narrow_counts])
    return partial_counts.groupBy("product_id").agg(
        F.sum("partners").alias("partner_count")
    )


def _build_basket_bitmaps(items: DataFrame, profiles: DataFrame) -> DataFrame:
    """Encode baskets as (order_id, word, bits) rows of 64-bit words, clustering popular products."""
    ranked = with_window_columns(
        profiles, [], [-F.col("order_count"), "product_id"], rank=position()
    )
    product_bits = ranked.select(
        "product_id",
        F.shiftright("rank", 6).alias("word"),
        F.expr("shiftleft(1L, int(rank & 63))").alias("bit"),
    )
    return materialize(
        items.join(product_bits, "product_id")
        .groupBy("order_id", "word")
        .agg(F.bit_or("bit").alias("bits"))
    )


def _find_representatives(items: DataFrame) -> DataFrame:
    """Map each product to its `leader`, the lowest product id whose baskets have the same 128-bit hash."""
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), "order_id")) for seed in range(2)]
    fingerprints = items.groupBy("product_id").agg(
        F.struct(*hash_parts).alias("baskets")
    )
    representatives = fingerprints.groupBy("baskets").agg(
        F.min("product_id").alias("leader")
    )
    return join_skewed_to_aggregate(
        fingerprints, representatives, "baskets", "inner"
    ).drop("baskets")


def _beyond_widest(others: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Compute `added` per product and word: bits set in the `others` baskets but not in its widest."""
    return (
        others.join(bitmaps, "order_id")
        .groupBy("product_id", "leader", F.col("widest_id").alias("order_id"), "word")
        .agg(F.bit_or("bits").alias("others"))
        .join(bitmaps, ["order_id", "word"], "left")
        .select(
            "product_id", "leader", "word", _clear_bits("others", "bits").alias("added")
        )
    )


def _clear_bits(bits_column: str, taken: str) -> Column:
    return F.col(bits_column).bitwiseAND(F.bitwise_not(F.coalesce(taken, F.lit(0))))


def compute_product_pagerank(
    items: DataFrame, profiles: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each product's PageRank `score`, weighting edges by the number of shared baskets.

    The edge list is never built. Each product contributes the same share to each of its baskets and
    receives the other products' contributions, so an iteration is linear in the number of items.
    Items are partitioned once; after that, only shares and their sums are shuffled.
    """
    uniform_score = 1 / max(row_count(profiles), 1)
    scores = profiles.select(
        "product_id", "order_count", "weight", F.lit(uniform_score).alias("score")
    )
    share = F.col("score") / F.col("weight")
    with pooled_shares(items) as aggregate_shares:
        for iteration in range(iterations):
            share_totals = aggregate_shares(
                scores.select("product_id", share.alias("share"))
            )
            incoming_score = F.col("collected") - F.col("order_count") * share
            previous_scores = scores
            scores = materialize(
                scores.join(share_totals, "product_id")
                .withColumn(
                    "score", (1 - damping) * uniform_score + damping * incoming_score
                )
                .drop("collected")
            )
            if iteration:
                release(previous_scores)
    return scores.select("product_id", "score")
