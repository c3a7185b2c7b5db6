"""Product co-occurrence in sold orders. Quantities and duplicate lines are ignored."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.operators import baskets
from stockwright.operators.components import connected_components
from stockwright.operators.joins import join_skewed_to_aggregate
from stockwright.sources.scratch import materialize
from stockwright.sources.store import Store


def _read_basket_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.build_basket_items(
        *Store(spark, data_dir).read_all("shop_orders", "order_items")
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders.

    `confidence` is the fraction of the first product's orders that also contain the second. `lift`
    is the ratio of observed co-occurrence to that expected if the products were independent.
    """
    basket_items = _read_basket_members(spark, data_dir)
    basket_count = basket_items.agg(F.count_distinct("order_id")).scalar()
    pair_count = F.col("pair_orders").cast("double")
    lift_denominator = F.col("a_orders").cast("double") * F.col("b_orders")
    return baskets.find_frequent_pairs(basket_items, min_orders).withColumns(
        {
            "confidence": pair_count / F.col("a_orders"),
            "lift": pair_count * basket_count / lift_denominator,
        }
    )


def product_affinity_groups(
    spark: SparkSession, data_dir: str, min_orders: int = 3, min_percent: int = 5
) -> DataFrame:
    """Find connected components of the co-purchase graph, as groups of products to stock together.

    Two products share an edge if they co-occur in at least `min_orders` orders and in at least
    `min_percent` percent of each product's orders. `group_id` is the group's smallest product id.
    """
    meets_min_percent = (
        F.col("pair_orders") * 100 >= F.greatest("a_orders", "b_orders") * min_percent
    )
    edges = baskets.find_frequent_pairs(
        _read_basket_members(spark, data_dir), min_orders
    ).where(meets_min_percent)
    groups = connected_components(edges.select(baskets.PAIR)).toDF(
        "product_id", "group_id"
    )
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return join_skewed_to_aggregate(groups, group_sizes, "group_id").select(
        "product_id", "group_id", "group_size"
    )


def product_basket_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph. Scores sum to 1."""
    basket_items = materialize(
        baskets.with_basket_size(_read_basket_members(spark, data_dir))
    )
    profiles = materialize(baskets.build_product_profiles(basket_items))
    scores = baskets.compute_product_pagerank(
        basket_items, profiles, iterations, damping
    )
    return baskets.count_partners(basket_items, profiles).join(scores, "product_id")


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 10, max_size: int = 4
) -> DataFrame:
    """Find bundle candidates: itemsets of 2 to `max_size` products in at least `min_orders` orders."""
    return baskets.find_frequent_itemsets(
        _read_basket_members(spark, data_dir), min_orders, max_size
    ).select(
        F.concat_ws(",", "products").alias("product_ids"),
        F.size("products").alias("set_size"),
        "order_count",
    )
