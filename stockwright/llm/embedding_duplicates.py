"""Near-duplicate detection for embeddings, using a cosine similarity join on spherical-cap filters.

1. Identical vectors are deduplicated into one member, weighted by its row count.
2. Each member is list-decoded to find all filters (buckets) that contain it.
3. In oversized buckets, members within half the threshold angle of an anchor form a cluster (the
   `family` column). By the triangle inequality all pairs in a cluster are linked, so they are
   counted without being compared.
4. The remaining pairs in a bucket are prefiltered with short bit sketches, and vectors are fetched
   and verified only for the candidates. Each pair is counted in the first bucket it shares.

Each tile returns a link count and a component label per member, so pairs are never shuffled.
"""

import math
from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.llm import buckets
from stockwright.llm.cap_filters import (
    CapFilters,
    rescale_vectors,
    max_hamming_distance,
    l2_normalize,
)
from stockwright.llm.columnar import Ragged, mix64
from stockwright.llm.linkage import find_components, label_components
from stockwright.operators.joins import join_skewed_to_aggregate, union_by_name
from stockwright.sources.scratch import materialize, release

# Fraction of the false-negative budget allocated to the sketches; the filters get the rest.
_SKETCH_LOSS_FRACTION = 0.1
# Prevents floating-point error from admitting a vector on the boundary of a cluster.
_BOUNDARY_EPSILON = 1e-9


def group_similar_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    recall: float = 0.999,
    filter_size: int = 64,
    block_rows: int = 256,
    seed: int = 1,
) -> DataFrame:
    """Group similar vectors and return the integer id, n_links, component_id and kept for each row.

    Two rows are linked only if their double-precision cosine similarity is at least `threshold`
    (inclusive). A pair exactly at the threshold is found with probability `recall`, and more
    similar pairs with higher probability. n_links is the number of other rows linked directly,
    component_id is the smallest id in the connected component, and kept marks the row with that id.
    Filters are sized for about `filter_size` vectors, and oversized ones are compared in blocks of
    `block_rows`.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Neither are vectors of different lengths. A row with a null id is never linked, has a null
    component_id and is kept. Duplicate rows are linked to each other and get the same result;
    different vectors with the same id may have their groups and counts merged. Other columns are
    ignored, and empty input returns an empty result.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    df = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    df = df.withColumn("fingerprint", _fingerprint(F.col("id"), F.col("vector")))
    unique_vectors = materialize(
        df.where(F.col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(
            F.min("id").alias("member"), F.count("*").alias("weight"), F.first("vector")
        )
        .toDF("fingerprint", "member", "weight", "vector")
    )
    miss_rate = 1 - recall
    filter_recall = 1 - miss_rate * (1 - _SKETCH_LOSS_FRACTION)
    members = materialize(
        _add_filters_and_sketch(
            unique_vectors, threshold, filter_recall, filter_size, seed
        )
    )
    release(unique_vectors)
    bucket_sizes = (
        _explode_postings(members).groupBy("bucket").agg(F.count("*").alias("size"))
    )
    oversized = materialize(bucket_sizes.where(F.col("size") > block_rows))
    clusters = materialize(_cluster_by_anchor(members, oversized, threshold))

    tiled = _build_tiled_postings(
        members.join(clusters.drop("weight"), "member", "left"), oversized, block_rows
    )
    candidates = _filter_by_sketch(
        tiled, max_hamming_distance(threshold, miss_rate * _SKETCH_LOSS_FRACTION)
    )
    enriched = candidates.join(
        members.select("member", "weight", "vector", "filters"), "member"
    )
    # An id can map to several vectors, and only some of them may belong to this bucket.
    verified = _verify(
        enriched.where(F.array_contains("filters", F.col("bucket"))), threshold
    )
    edges = union_by_name([verified, _count_cluster_links(clusters)])
    edges = materialize(
        edges.groupBy("member", "label").agg(F.sum("links").alias("links"))
    )

    groups = (
        members.join(
            edges.groupBy("member").agg(F.sum("links").alias("links")), "member", "left"
        )
        .join(find_components(edges.select("member", "label")), "member", "left")
        .select(
            "fingerprint",
            (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "member").alias("component"),
        )
    )
    component = F.coalesce("component", "id")
    return df.join(groups, "fingerprint", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def _fingerprint(row_id: Column, vector: Column) -> Column:
    """Return a 128-bit hash of the vector, or null if the id is null or the vector is invalid."""
    # NaN sorts above all numbers, so it propagates to the maximum.
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    has_no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    is_valid = row_id.isNotNull() & has_no_nulls & (max_abs > 0) & (max_abs < math.inf)
    return F.when(is_valid, F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _add_filters_and_sketch(
    unique_vectors: DataFrame,
    threshold: float,
    recall: float,
    filter_size: int,
    seed: int,
) -> DataFrame:
    """Add `filters` and `sketch` columns, using a separate filter set for each vector length."""
    dimension_counts = sorted(
        unique_vectors.groupBy(F.size("vector")).count().collect()
    )
    filter_sets = [
        CapFilters.design(dimension, filter_size / count, threshold, recall, seed)
        for dimension, count in dimension_counts
    ]
    id_offsets = list(
        accumulate((filter_set.size for filter_set in filter_sets), initial=0)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dimensions = batch["vector"].value_lengths().to_numpy()
            for filter_set, id_offset in zip(filter_sets, id_offsets):
                if len(subset := batch.filter(dimensions == filter_set.dimension)):
                    unit_vectors = l2_normalize(_to_matrix(subset["vector"]))
                    matches = filter_set.decode(unit_vectors)
                    filters = pa.ListArray.from_arrays(
                        matches.offsets, matches.values + id_offset
                    )
                    sketches = pa.array(
                        map(bytes, filter_set.sketches(unit_vectors)), pa.binary()
                    )
                    yield subset.append_column("filters", filters).append_column(
                        "sketch", sketches
                    )

    schema = f"{unique_vectors.schema.toDDL()}, filters array<long>, sketch binary"
    return unique_vectors.mapInArrow(decode_batches, schema)


def _explode_postings(members: DataFrame, *columns: str) -> DataFrame:
    return members.select(F.explode("filters").alias("bucket"), "member", *columns)


def _build_tiled_postings(
    members: DataFrame, oversized: DataFrame, block_rows: int
) -> DataFrame:
    """Assign postings to tiles. Oversized buckets are split; every other bucket is one tile."""
    postings = _explode_postings(members, "family", "sketch")
    to_split = buckets.filter_candidate_buckets(
        postings.join(oversized, "bucket", "left_semi")
    )
    unsplit = postings.join(oversized, "bucket", "left_anti")
    return union_by_name([buckets.assign_tiles(to_split, block_rows), unsplit]).fillna(
        0, ["tile", "side"]
    )


def _cluster_by_anchor(
    members: DataFrame, oversized: DataFrame, threshold: float
) -> DataFrame:
    """Return (member, weight, family) for members of oversized buckets that are near an anchor."""

    @F.arrow_udf("double")
    def cosine_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            left.to_numpy(zero_copy_only=False), right.to_numpy(zero_copy_only=False)
        )
        cosines = [
            l2_normalize(a) @ l2_normalize(b) if len(a) == len(b) else -1.0
            for a, b in pairs
        ]
        return pa.array(cosines, pa.float64())

    postings = materialize(_explode_postings(members).join(oversized, "bucket"))
    top_anchor = F.max(F.struct("votes", "anchor"))["anchor"].alias("family")
    assigned = materialize(
        buckets.count_anchor_votes(postings).groupBy("member").agg(top_anchor)
    )
    anchored = materialize(
        members.select("member", "weight", "vector").join(assigned, "member")
    )
    release(postings, assigned)
    # Anchors also belong to oversized buckets, so no other vectors need to be shuffled.
    anchors = anchored.groupBy(F.col("member").alias("family")).agg(
        F.min("vector").alias("centre")
    )
    cos_half_angle = math.sqrt((1 + threshold) / 2)
    is_close = (
        cosine_similarity("vector", "centre") >= cos_half_angle + _BOUNDARY_EPSILON
    )
    flagged = join_skewed_to_aggregate(anchored, anchors, "family", "inner").withColumn(
        "close", is_close
    )
    return flagged.where("close").select("member", "weight", "family")


def _count_cluster_links(clusters: DataFrame) -> DataFrame:
    """Count the links within each cluster and return (member, label, links)."""
    totals = clusters.groupBy("family").agg(
        F.sum("weight").alias("total"), F.min("member").alias("label")
    )
    links = (F.col("total") - F.col("weight")).alias("links")
    return join_skewed_to_aggregate(clusters, totals, "family").select(
        "member", "label", links
    )


def _filter_by_sketch(tiled: DataFrame, max_distance: int) -> DataFrame:
    """Keep rows in candidate pairs whose sketches are within Hamming distance `max_distance`.

    Similar members share many buckets, but each pair is counted only in the first. When a member
    has the same neighbors in several tiles, only the tile with the lowest bucket id is kept.
    """

    def filter_batch(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        bits = Ragged.of_bytes(batch["sketch"]).values.view(np.uint64)
        words = np.ascontiguousarray(bits.reshape(len(batch), -1).T)
        row_hashes = mix64(mix64(batch["member"].to_numpy().view(np.uint64)) + words[0])
        has_match = np.zeros(len(batch), bool)
        neighbor_hash = mix64(row_hashes)
        for left, right in buckets.iter_tile_pairs(batch, offsets):
            is_close = (
                sum(np.bitwise_count(w[left] ^ w[right]) for w in words) <= max_distance
            )
            left, right = left[is_close], right[is_close]
            has_match[left] = has_match[right] = True
            neighbor_hash[left] += row_hashes[right]
            neighbor_hash[right] += row_hashes[left]
        result = batch.drop_columns("sketch").append_column(
            "company", neighbor_hash.view(np.int64)
        )
        yield result.filter(has_match)

    candidates = buckets.map_tiles(
        tiled, filter_batch, f"{tiled.drop('sketch').schema.toDDL()}, company long"
    )
    first_tile = F.min(F.struct(*buckets.TILE_KEY, "side", "family")).alias("first")
    deduplicated = (
        candidates.repartition("member").groupBy("member", "company").agg(first_tile)
    )
    return deduplicated.select("member", "first.*").distinct()


def _verify(suspects: DataFrame, threshold: float) -> DataFrame:
    """Verify candidates by exact cosine similarity and return (member, label, links) per tile.

    `links` is the total weight of a member's matches in the tile, and `label` is a representative
    of its connected component in that tile.
    """

    def verify_batch(
        batch: pa.RecordBatch, offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        ids, weights, sides = (
            batch[name].to_numpy() for name in ("member", "weight", "side")
        )
        clusters = buckets.encode_cluster_labels(batch)
        labels = ids.copy()
        links = np.zeros(len(batch), np.int64)
        for start, end in pairwise(offsets.tolist()):
            rows = start + np.argsort(ids[start:end])
            tile = batch.take(rows)
            vectors = rescale_vectors(_to_matrix(tile["vector"]))
            norms = np.linalg.norm(vectors, axis=1)
            adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
            adjacency &= sides[rows, None] == -sides[rows]
            adjacency &= clusters[rows, None] != clusters[rows]
            if adjacency.any():
                adjacency &= ~_shares_earlier_filter(tile)
                links[rows] = adjacency @ weights[rows]
                labels[rows] = ids[
                    rows[label_components(len(rows), *np.nonzero(adjacency))]
                ]
        yield pa.record_batch({"member": ids, "label": labels, "links": links}).filter(
            links > 0
        )

    return buckets.map_tiles(
        suspects, verify_batch, "member long, label long, links long"
    )


def _shares_earlier_filter(tile: pa.RecordBatch) -> np.ndarray:
    """Return a pairwise mask of rows that share a filter with a lower id than the tile's bucket."""
    ids = Ragged.of_lengths(
        tile["filters"].flatten().to_numpy(), tile["filters"].value_lengths()
    )
    earlier_ids = ids.where(ids.values < tile["bucket"][0].as_py())
    unique_ids, columns = np.unique(earlier_ids.values, return_inverse=True)
    incidence = np.zeros((len(tile), len(unique_ids)), np.float32)
    incidence[earlier_ids.owners, columns] = 1
    return incidence @ incidence.T > 0
