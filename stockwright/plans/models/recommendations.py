"""Recommend products based on customer category affinity and product popularity.

Purchase probability is modelled as P(category | customer) * P(product | category). The first
factor is estimated from the customer's own purchases, the second from all customers' purchases.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockwright.functions.times import timestamp_literal
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.operators.layout import task_count
from stockwright.operators.ordered import group_sum, with_window_columns, position
from stockwright.operators.sales import sold_lines
from stockwright.plans.models.quality import report_quality
from stockwright.sources.scratch import materialize, row_count
from stockwright.sources.store import Store

PURCHASE_KEY = ["customer_id", "product_id"]
# Affinities are smoothed toward overall popularity with a prior weight of this many purchases.
_PRIOR_PURCHASES = 3.0
_RANKING_KEYS = {"overall": [], "category": ["category_id"]}


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = datetime(2026, 4, 1, tzinfo=UTC),
    count: int = 10,
) -> DataFrame:
    """Recommend `count` active products to every customer with a purchase before `cutoff`.

    Trains only on orders before the cutoff and excludes products the customer had bought by then.
    `recommendation_quality` counts the customers who later bought a recommended product, for both
    the model and a baseline that recommends the most popular products.
    """
    store = Store(spark, data_dir, output_dir)
    orders, items, customers, products = store.read_all(
        "shop_orders", "order_items", "customers", "products"
    )
    is_before_cutoff = F.col("created_at") < timestamp_literal(cutoff)
    purchases = materialize(_distinct_purchases(orders.where(is_before_cutoff), items))
    rankings = _build_popularity_rankings(purchases, products)
    affinities = materialize(
        purchases.join(
            products.select("product_id", "category_id"), "product_id", "left"
        )
        .groupBy("customer_id", "category_id")
        .agg(F.count("*").alias("purchases"))
        .join(customers, "customer_id", "left_semi")
    )
    candidates = _generate_candidates(affinities, purchases, rankings, count)
    recommendations = materialize(
        _select_top_candidates(candidates, F.desc("score"), count)
    )

    variants = {
        "model": recommendations,
        "baseline": _select_top_candidates(candidates, F.col("overall_rank"), count),
    }
    metrics = (
        union_by_name(
            df.withColumn(name, F.col("customer_id")) for name, df in variants.items()
        )
        .join(
            _distinct_purchases(orders.where(~is_before_cutoff), items),
            PURCHASE_KEY,
            "left_semi",
        )
        .agg(*(F.count_distinct(name).alias(name) for name in variants))
    )
    report_quality(
        store, "recommendation_quality", "customers who bought a suggestion", metrics
    )
    return recommendations


def _distinct_purchases(orders: DataFrame, items: DataFrame) -> DataFrame:
    return sold_lines(orders, items, "customer_id").select(PURCHASE_KEY).distinct()


def _build_popularity_rankings(purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each active product's rank and share of buyers, overall and within its category."""
    buyer_counts = purchases.groupBy("product_id").agg(F.count("*").alias("buyers"))
    active_products = (
        products.where("is_active")
        .join(buyer_counts, "product_id", "left")
        .select(
            "product_id", "category_id", F.coalesce("buyers", F.lit(0)).alias("buyers")
        )
    )
    sort_keys = [-F.col("buyers"), "product_id"]
    for scope, partition_keys in _RANKING_KEYS.items():
        active_products = with_window_columns(
            active_products,
            partition_keys,
            sort_keys,
            no_larger_than=products,
            **{f"{scope}_rank": position(), f"{scope}_buyers": group_sum("buyers")},
        ).withColumn(
            f"{scope}_share", F.col("buyers") / F.greatest(f"{scope}_buyers", F.lit(1))
        )
    return materialize(active_products)


def _generate_candidates(
    affinities: DataFrame, purchases: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return every unpurchased product that could be in a customer's top `count`, with its `score`.

    Scores decrease along each ranking, so only the top `count` unpurchased products are needed,
    overall and in each category the customer has bought from. Candidates are exploded after
    repartitioning by customer, in the same task that ranks them.
    """
    join_keys = ["chart", "place"]
    rank_cols = ["category_id", "overall_rank", "category_rank"]
    purchased_ranks = materialize(
        purchases.join(rankings, "product_id").select("customer_id", *rank_cols)
    )
    overall_affinities = affinities.select(
        "customer_id", F.lit(0).alias("purchases")
    ).distinct()
    candidate_ranks = materialize(
        union_by_name(
            _top_unpurchased_ranks(scope, df, purchased_ranks, count)
            for scope, df in [
                ("overall", overall_affinities),
                ("category", affinities.dropna()),
            ]
        )
    )

    def explode_ranks(df: DataFrame) -> DataFrame:
        return df.withColumn("place", F.explode("places")).drop("places")

    ranking_entries = union_by_name(
        rankings.withColumns(
            {"chart": _ranking_name(scope), "place": F.col(f"{scope}_rank")}
        )
        for scope in _RANKING_KEYS
    )
    top_products = materialize(
        ranking_entries.join(
            explode_ranks(candidate_ranks).select(join_keys).distinct(), join_keys
        )
    )
    # A candidate from the overall ranking also appears in its category ranking if the customer has
    # bought from that category. That row has the full score, so take the maximum.
    score = F.col("purchases") * F.col("category_share") + _PRIOR_PURCHASES * F.col(
        "overall_share"
    )
    num_partitions = task_count(
        rankings.sparkSession, row_count(candidate_ranks) * count
    )
    return (
        explode_ranks(candidate_ranks.repartition(num_partitions, "customer_id"))
        .join(top_products, join_keys)
        .groupBy(*PURCHASE_KEY, "overall_rank")
        .agg(F.max(score).alias("score"))
    )


def _ranking_name(chart: str) -> Column:
    return F.concat_ws(" ", F.lit(chart), *_RANKING_KEYS[chart])


def _top_unpurchased_ranks(
    chart: str, affinities: DataFrame, purchased_ranks: DataFrame, count: int
) -> DataFrame:
    """Return each affinity row's top `count` unpurchased ranks in ranking `chart`, as `places`."""
    group_keys = ["customer_id", *_RANKING_KEYS[chart]]
    rank_col = f"{chart}_rank"
    excluded_ranks = (
        with_window_columns(
            purchased_ranks.select(*group_keys, rank_col),
            group_keys,
            [rank_col],
            taken=position(),
        )
        .withColumn("free_above", F.col(rank_col) - F.col("taken"))
        .where(F.col("free_above") < count)
    )
    # Each purchase with fewer than n unpurchased ranks above it adds 1 to the n-th unpurchased rank.
    shifted_ranks = (
        n + F.count_if(F.col("free_above") < n) for n in range(1, count + 1)
    )
    unpurchased = excluded_ranks.groupBy(group_keys).agg(
        F.array(*shifted_ranks).cast("array<long>").alias("places")
    )
    ranks = F.coalesce("places", F.sequence(F.lit(1), F.lit(count))).alias("places")
    return join_skewed_to_aggregate(affinities, unpurchased, group_keys).select(
        "customer_id", "purchases", _ranking_name(chart).alias("chart"), ranks
    )


def _select_top_candidates(
    candidates: DataFrame, order: Column, count: int
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(order, "overall_rank")
    )
    ranked = candidates.select(
        "customer_id", rank.alias("suggestion_rank"), "product_id"
    )
    return ranked.where(F.col("suggestion_rank") <= count)
