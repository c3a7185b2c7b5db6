"""Pairwise comparison within hash buckets, split into tasks of bounded size.

Each row assigns a `member` to a `bucket`. Members with the same non-null `family` are already in
the same cluster and need no comparison. This keeps buckets with many duplicates cheap: only the
members outside the largest cluster (`outsiders`) have to be compared with the others.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.joins import join_skewed_to_aggregate

TILE_KEY = ["bucket", "tile"]

GroupFunction = Callable[[pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]]


def filter_shared_buckets(df: DataFrame) -> DataFrame:
    """Keep rows in buckets with more than one member, and add the bucket `size`."""
    sizes_df = df.groupBy("bucket").agg(F.count("*").alias("size"))
    return join_skewed_to_aggregate(
        df, sizes_df.where(F.col("size") > 1), "bucket", "inner"
    )


def count_anchor_votes(shared_df: DataFrame) -> DataFrame:
    """Return (member, anchor, votes), counting the member's buckets where `anchor` is most central.

    The member with the largest average bucket size is closest to the center of a duplicate
    cluster, so it is the most likely to be similar to all the others.
    """
    centrality_df = shared_df.groupBy("member").agg(F.avg("size").alias("centrality"))
    anchors_df = (
        shared_df.join(centrality_df, "member")
        .groupBy("bucket")
        .agg(F.max(F.struct("centrality", "member"))["member"].alias("anchor"))
    )
    joined_df = join_skewed_to_aggregate(shared_df, anchors_df, "bucket", "inner")
    return joined_df.groupBy("member", "anchor").agg(F.count("*").alias("votes"))


def filter_candidate_buckets(df: DataFrame) -> DataFrame:
    """Keep rows in buckets with a candidate pair, and add `size`, `outsiders` and `inside`."""
    cluster_counts_df = df.groupBy("bucket", "family").count()
    cluster_size = F.when(F.col("family").isNotNull(), F.col("count")).otherwise(0)
    bucket_stats_df = cluster_counts_df.groupBy("bucket").agg(
        F.sum("count").alias("size"),
        (F.sum("count") - F.max(cluster_size)).alias("outsiders"),
        F.max(F.struct(cluster_size, "family"))["family"].alias("largest"),
    )
    candidates_df = bucket_stats_df.where(
        (F.col("size") > 1) & (F.col("outsiders") > 0)
    )
    in_largest_cluster = F.coalesce(F.col("family") == F.col("largest"), F.lit(False))
    joined_df = join_skewed_to_aggregate(df, candidates_df, "bucket", "inner")
    return joined_df.withColumn("inside", in_largest_cluster).drop("largest")


def assign_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate rows across tiles so that each candidate pair is compared in exactly one tile.

    Expects the output of `filter_candidate_buckets`. Buckets larger than `block_rows` are
    hash-partitioned into blocks of about that size. A tile holds one block (`side` 0) or two
    (`side` -1 and 1). Blocks of the largest cluster are never paired with each other.
    """
    size = F.col("size")
    outsiders = F.col("outsiders")
    is_split = F.col("size") > block_rows
    outsider_blocks = F.ceil(outsiders / block_rows)
    cluster_blocks = F.when(
        is_split, F.ceil((size - outsiders) / block_rows)
    ).otherwise(0)
    in_cluster_block = is_split & F.col("inside")
    salt = F.xxhash64("member")
    block = F.when(
        in_cluster_block, outsider_blocks + F.pmod(salt, cluster_blocks)
    ).otherwise(F.pmod(salt, outsider_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_cluster_block, outsider_blocks).otherwise(
            outsider_blocks + cluster_blocks
        )
        - 1,
    )
    exploded_df = df.select(
        "*", block.alias("block"), F.explode(paired_blocks).alias("facing")
    )
    tile = F.shiftleft(F.least("block", "facing"), 32) + F.greatest("block", "facing")
    side = F.signum(F.col("block") - F.col("facing")).cast("byte")
    tiled_df = exploded_df.withColumns({"tile": tile, "side": side})
    return tiled_df.drop("size", "outsiders", "inside", "block", "facing")


def map_tiles(df: DataFrame, func: GroupFunction, schema: str) -> DataFrame:
    """Call `func(batch, offsets)` on batches of complete tiles; `offsets` are the tile boundaries.

    Most tiles have only two or three rows, so the overhead of one call per tile would dominate.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            keys = np.stack([batch[name].to_numpy() for name in TILE_KEY])
            starts = np.flatnonzero(
                np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
            )
            if len(starts) > 1:
                yield from func(batch[: starts[-1]], starts)
            pending = [batch[starts[-1] :]]
        for batch in pending:
            yield from func(batch, np.array([0, len(batch)]))

    return (
        df.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(process_partition, schema)
    )


def encode_cluster_labels(batch: pa.RecordBatch) -> np.ndarray:
    """Encode `family` as integer labels, giving each null a unique label."""
    labels = batch["family"].dictionary_encode().indices.fill_null(-1).to_numpy()
    return np.where(labels < 0, -1 - np.arange(len(batch)), labels)


def iter_tile_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all candidate pairs, in chunks no larger than the batch."""
    sides = batch["side"].to_numpy()
    labels = encode_cluster_labels(batch)
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    left = np.arange(len(batch))
    for distance in range(1, np.diff(offsets).max()):
        left = left[left + distance < tile_ends[left]]
        right = left + distance
        is_candidate = (sides[left] == -sides[right]) & (labels[left] != labels[right])
        yield left[is_candidate], right[is_candidate]
