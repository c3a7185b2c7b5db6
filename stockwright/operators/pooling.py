"""Iteratively aggregate product shares through baskets without reshuffling the membership table.

Each product contributes its `share` to every basket that contains it. Its `collected` value is
the sum of those baskets' totals.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import repeated_join, union_by_name
from stockwright.operators.layout import task_count
from stockwright.session import SLICE_ROWS
from stockwright.sources.scratch import materialize, release, row_count

# Maps (product_id, share) to (product_id, collected).
Pool = Callable[[DataFrame], DataFrame]

# At two 32-bit integers each, this many members use the same memory as one hash table row.
_MEMBERS_PER_ROW = 8


@contextmanager
def pooled_shares(members: DataFrame) -> Iterator[Pool]:
    """Yield a `Pool` over materialized `members` with `width`. Oversized baskets span tasks."""
    is_oversized = F.col("width") > SLICE_ROWS.get(members.sparkSession)
    with ExitStack() as stack:
        block_pool = stack.enter_context(
            _pool_by_blocks(members.where(~is_oversized), row_count(members))
        )
        if members.where(is_oversized).isEmpty():
            yield block_pool
            return
        slice_pool = stack.enter_context(_pool_by_slices(members.where(is_oversized)))

        def aggregate_shares(shares: DataFrame) -> DataFrame:
            partial_sums = union_by_name([block_pool(shares), slice_pool(shares)])
            return partial_sums.groupBy("product_id").agg(
                F.sum("collected").alias("collected")
            )

        yield aggregate_shares


@contextmanager
def _pool_by_slices(members: DataFrame) -> Iterator[Pool]:
    order_counts = materialize(
        members.groupBy("product_id").agg(F.count("*").alias("order_count"))
    )
    members_with_counts = members.drop("width").join(order_counts, "product_id")
    with (
        repeated_join(
            members_with_counts, "product_id", "order_count"
        ) as join_on_product,
        repeated_join(members, "order_id", "width") as join_on_order,
    ):

        def aggregate_shares(shares: DataFrame) -> DataFrame:
            basket_totals = (
                join_on_product(shares.join(order_counts, "product_id"))
                .groupBy("order_id")
                .agg(F.sum("share").alias("pot"), F.count("*").alias("width"))
            )
            return (
                join_on_order(basket_totals)
                .groupBy("product_id")
                .agg(F.sum("pot").alias("collected"))
            )

        yield aggregate_shares


@contextmanager
def _pool_by_blocks(members: DataFrame, size: int) -> Iterator[Pool]:
    """Hash whole baskets into blocks of bounded size, and products into as many `home` buckets.

    A routing table, built once, holds the sorted product ids for each (home, block) pair. Each
    iteration then shuffles only packed values in that order: one in each direction per product
    and block, regardless of how many baskets in the block contain the product.
    """
    spark = members.sparkSession
    parallelism = min(spark.sparkContext.defaultParallelism, task_count(spark, size))
    num_blocks = max(parallelism, task_count(spark, size // _MEMBERS_PER_ROW))
    num_partitions = max(
        num_blocks, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def hash_bucket(column: str, alias: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(num_blocks)).alias(alias)

    def pack(arrays: list[np.ndarray], dtype: type) -> pa.Array:
        return pa.array(
            [array.astype(dtype).tobytes() for array in arrays], pa.binary()
        )

    def unpack(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
        return [np.frombuffer(buffer, dtype) for buffer in column.to_pylist()]

    def build_index(block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [(name, "ascending") for name in ("home", "product_id", "order_id")]
        )
        home_ids, offsets = np.unique(block["home"], return_index=True)
        _, basket_indices = np.unique(block["order_id"], return_inverse=True)
        ids_by_home = np.split(block["product_id"].to_numpy(), offsets[1:])
        products, counts = zip(
            *(np.unique(ids, return_counts=True) for ids in ids_by_home)
        )
        return pa.table(
            {
                "block": block["block"].take(offsets),
                "home": home_ids,
                "products": pack(products, np.int64),
                "counts": pack(counts, np.int32),
                "baskets": pack(np.split(basket_indices, offsets[1:]), np.int32),
            }
        )

    def scatter_shares(routes: pa.Table, shares: pa.Table) -> pa.Table:
        shares = shares.sort_by("product_id")
        ids = shares["product_id"].to_numpy()
        values = shares["share"].to_numpy()
        chunks = [
            values[ids.searchsorted(chunk)]
            for chunk in unpack(routes["products"], np.int64)
        ]
        return routes.select(["block", "home"]).append_column(
            "values", pack(chunks, np.float64)
        )

    def aggregate_block(block_index: pa.Table, scattered: pa.Table) -> pa.Table:
        block_index = block_index.sort_by("home")
        shares = unpack(scattered.sort_by("home")["values"], np.float64)
        counts = np.concatenate(unpack(block_index["counts"], np.int32))
        basket_indices = np.concatenate(unpack(block_index["baskets"], np.int32))
        basket_totals = np.bincount(
            basket_indices, np.repeat(np.concatenate(shares), counts)
        )
        sums = np.add.reduceat(
            basket_totals[basket_indices], np.cumsum(counts) - counts
        )
        chunks = np.split(sums, np.cumsum([len(chunk) for chunk in shares])[:-1])
        return block_index.select(["block", "home"]).append_column(
            "values", pack(chunks, np.float64)
        )

    def gather_sums(routes: pa.Table, partial_sums: pa.Table) -> pa.Table:
        products = np.concatenate(unpack(routes.sort_by("block")["products"], np.int64))
        sums = np.concatenate(
            unpack(partial_sums.sort_by("block")["values"], np.float64)
        )
        ids, product_indices = np.unique(products, return_inverse=True)
        return pa.table(
            {"product_id": ids, "collected": np.bincount(product_indices, sums)}
        )

    def apply_cogrouped(
        cached: DataFrame, key: str, df: DataFrame, func: Callable, schema: str
    ) -> DataFrame:
        # Re-alias the columns to avoid ambiguity with the same table in the lineage of `df`.
        grouped = cached.toDF(*cached.columns).groupBy(key)
        return grouped.cogroup(df.groupBy(key)).applyInArrow(func, schema)

    key_schema = "block long, home long"
    indexed = materialize(
        members.where(F.col("product_id").isNotNull())
        .select(
            hash_bucket("order_id", "block"),
            hash_bucket("product_id", "home"),
            "order_id",
            "product_id",
        )
        .repartition(num_partitions, "block")
        .groupBy("block")
        .applyInArrow(
            build_index, f"{key_schema}, products binary, counts binary, baskets binary"
        )
    )
    routes_by_home = (
        indexed.drop("counts", "baskets").repartition(num_partitions, "home").persist()
    )
    index_by_block = (
        indexed.drop("products").repartition(num_partitions, "block").persist()
    )

    def aggregate_shares(shares: DataFrame) -> DataFrame:
        shares = shares.select(hash_bucket("product_id", "home"), "product_id", "share")
        scattered = apply_cogrouped(
            routes_by_home,
            "home",
            shares,
            scatter_shares,
            f"{key_schema}, values binary",
        )
        partial_sums = apply_cogrouped(
            index_by_block,
            "block",
            scattered,
            aggregate_block,
            f"{key_schema}, values binary",
        )
        return apply_cogrouped(
            routes_by_home,
            "home",
            partial_sums,
            gather_sums,
            "product_id long, collected double",
        )

    try:
        # The planner only knows the partitioning of a cached plan after it has been executed.
        routes_by_home.count()
        index_by_block.count()
        yield aggregate_shares
    finally:
        routes_by_home.unpersist()
        index_by_block.unpersist()
        release(indexed)
